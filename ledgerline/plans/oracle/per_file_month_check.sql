WITH r AS (SELECT 'eligibility' AS dataset, agency_code, source_file, report_month AS m FROM caseload_reports
  UNION ALL SELECT 'timeliness', agency_code, source_file, reporting_month FROM processing_reports)
SELECT dataset, agency_code, source_file, count(DISTINCT m) AS months, min(m) AS first_month, max(m) AS last_month
FROM r WHERE m IS NOT NULL GROUP BY 1,2,3 HAVING count(DISTINCT m) >= 2
