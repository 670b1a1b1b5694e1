WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT agency_code, region_code, reporting_month, CAST(substr(reporting_month,1,4) AS INT) AS year,
  'Q' || CAST((CAST(substr(reporting_month,6,2) AS INT) + 2) // 3 AS VARCHAR) AS quarter,
  strftime(make_date(CAST(substr(reporting_month,1,4) AS INT), CAST(substr(reporting_month,6,2) AS INT), 1), '%b') AS month_name,
  processing_type, disposed_count, timely_count,
  CASE WHEN (disposed_count) <> 0 THEN CAST(timely_count AS DOUBLE) / CAST(disposed_count AS DOUBLE) END AS rate,
  CASE WHEN processing_type = 'Applications' THEN 0.95 END AS benchmark_rate,
  CASE WHEN processing_type = 'Applications' AND disposed_count > 0 THEN CASE WHEN (disposed_count) <> 0 THEN CAST(timely_count AS DOUBLE) / CAST(disposed_count AS DOUBLE) END - 0.95 END AS benchmark_gap,
  CASE WHEN processing_type = 'Applications' AND NOT coalesce(disposed_count = 0, false) THEN
    CASE WHEN coalesce(CASE WHEN (disposed_count) <> 0 THEN CAST(timely_count AS DOUBLE) / CAST(disposed_count AS DOUBLE) END >= 0.95, false) THEN 'Meets Benchmark' ELSE 'Below Benchmark' END END AS benchmark_status
FROM gov
