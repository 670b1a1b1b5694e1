WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT agency_code, reporting_month, processing_type, count(DISTINCT region_code) AS regions,
  CAST(sum(disposed_count) AS BIGINT) AS disposed, CAST(sum(timely_count) AS BIGINT) AS timely,
  (CASE WHEN (sum(disposed_count)) <> 0 THEN sign(sum(timely_count)*100) * sign(sum(disposed_count)) * ((abs(CAST(sum(timely_count)*100 AS HUGEINT)) * 200 + abs(CAST(sum(disposed_count) AS HUGEINT))) // (2 * abs(CAST(sum(disposed_count) AS HUGEINT)))) / 100.0 END) AS percent
FROM gov GROUP BY ALL
