WITH sums AS (
  SELECT agency_code, region AS region_code, reporting_month, CAST(sum(disposed_count) AS BIGINT) AS disposed, CAST(sum(timely_count) AS BIGINT) AS timely
  FROM processing_reports
  WHERE region IN ('01', '02/09', '03', '04', '05', '06', '07', '08', '10', '11') AND processing_type = 'Applications'
    AND regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND timely_count >= 0 AND disposed_count >= timely_count
  GROUP BY ALL)
SELECT *, disposed - timely AS late, (disposed - timely) / nullif(sum(disposed - timely) OVER month, 0) AS late_share,
  CAST(greatest(ceil(CAST(disposed AS DECIMAL(18,0)) * 95 / 100.0) - timely, 0) AS BIGINT) AS missing_to_target,
  CAST(row_number() OVER (PARTITION BY agency_code, reporting_month ORDER BY disposed - timely DESC, region_code) AS INT) AS position
FROM sums WINDOW month AS (PARTITION BY agency_code, reporting_month)
