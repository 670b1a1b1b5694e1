SELECT agency_code, reporting_month, processing_type, region, disposed_count, timely_count, source_percent,
  CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE) AS computed_rate,
  source_percent - CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE) AS diff
FROM processing_reports WHERE disposed_count > 0 AND timely_count IS NOT NULL AND source_percent IS NOT NULL
  AND abs(source_percent - CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE)) > 0.00005
