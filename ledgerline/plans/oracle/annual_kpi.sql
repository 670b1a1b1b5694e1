WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), s AS (
  SELECT agency_code, CAST(substr(reporting_month,1,4) AS INT) AS year, count(*) AS rows,
    CAST(sum(disposed_count) AS BIGINT) AS disposed, CAST(sum(timely_count) AS BIGINT) AS timely
  FROM gov WHERE processing_type = 'Applications' GROUP BY ALL)
SELECT agency_code, year, rows, disposed, timely, (CASE WHEN (disposed) <> 0 THEN sign(timely*100) * sign(disposed) * ((abs(CAST(timely*100 AS HUGEINT)) * 20 + abs(CAST(disposed AS HUGEINT))) // (2 * abs(CAST(disposed AS HUGEINT)))) / 10.0 END) AS percent,
  (CASE WHEN (disposed) <> 0 THEN sign(timely*100 - disposed*95) * sign(disposed) * ((abs(CAST(timely*100 - disposed*95 AS HUGEINT)) * 200 + abs(CAST(disposed AS HUGEINT))) // (2 * abs(CAST(disposed AS HUGEINT)))) / 100.0 END) AS gap_points FROM s
