WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), s AS (
  SELECT agency_code, region_code, CAST(sum(disposed_count) AS BIGINT) AS disposed, CAST(sum(timely_count) AS BIGINT) AS timely
  FROM gov WHERE processing_type = 'Applications' GROUP BY ALL)
SELECT *, CASE WHEN (disposed) <> 0 THEN CAST(timely AS DOUBLE) / CAST(disposed AS DOUBLE) END AS rate,
  CAST(row_number() OVER (PARTITION BY agency_code ORDER BY CASE WHEN (disposed) <> 0 THEN CAST(timely AS DOUBLE) / CAST(disposed AS DOUBLE) END ASC NULLS LAST, region_code) AS INT) AS position
FROM s
