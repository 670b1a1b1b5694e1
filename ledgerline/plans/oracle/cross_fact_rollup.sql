WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
c AS (SELECT agency_code, CASE WHEN region_code IN ('02','09') THEN '02/09' ELSE region_code END AS region_code, reporting_month,
  CAST(sum(case_count) AS BIGINT) AS cases FROM matched WHERE region_code IS NOT NULL GROUP BY ALL),
p AS (SELECT agency_code, region_code, reporting_month, CAST(sum(disposed_count) AS BIGINT) AS disposed FROM gov
  WHERE processing_type = 'Applications' GROUP BY ALL)
SELECT coalesce(c.agency_code, p.agency_code) AS agency_code, coalesce(c.region_code, p.region_code) AS region_code,
  coalesce(c.reporting_month, p.reporting_month) AS reporting_month, c.cases, p.disposed,
  CASE WHEN c.cases <> 0 THEN CAST(p.disposed AS DOUBLE) * 1000 / CAST(c.cases AS DOUBLE) END AS applications_per_1000_cases
FROM c FULL OUTER JOIN p ON c.agency_code = p.agency_code AND c.region_code = p.region_code AND c.reporting_month = p.reporting_month
