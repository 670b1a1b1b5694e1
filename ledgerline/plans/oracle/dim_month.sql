WITH m AS (
  SELECT DISTINCT reporting_month FROM (SELECT report_month AS reporting_month FROM caseload_reports
  UNION ALL SELECT reporting_month FROM processing_reports) WHERE coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key, reporting_month, CAST(substr(reporting_month,1,4) AS INT) AS year,
  'Q' || CAST((CAST(substr(reporting_month,6,2) AS INT) + 2) // 3 AS VARCHAR) AS quarter,
  CAST(substr(reporting_month,6,2) AS INT) AS month_number,
  strftime(make_date(CAST(substr(reporting_month,1,4) AS INT), CAST(substr(reporting_month,6,2) AS INT), 1), '%b') AS month_name
FROM m
