SELECT agency_code, reporting_month, processing_type, region, count(*) AS rows,
  count(DISTINCT (disposed_count, timely_count, source_percent, source_file)) AS distinct_rows
FROM processing_reports GROUP BY 1,2,3,4 HAVING count(*) > 1
