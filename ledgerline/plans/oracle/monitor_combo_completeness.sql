WITH am AS (SELECT DISTINCT agency_code, reporting_month FROM processing_reports),
k AS (SELECT agency_code, reporting_month, count(*) AS rows,
  count(DISTINCT CASE WHEN processing_type IS NOT NULL THEN (region, processing_type) END) AS combos
  FROM processing_reports WHERE region IS NOT NULL AND region NOT IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC') GROUP BY 1,2),
r AS (SELECT am.agency_code, am.reporting_month, CAST(coalesce(rows,0) AS BIGINT) AS rows, CAST(coalesce(combos,0) AS BIGINT) AS combos
  FROM am LEFT JOIN k ON k.agency_code = am.agency_code AND k.reporting_month = am.reporting_month)
SELECT *, CASE WHEN rows = 20 AND combos = 20 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN rows = 20 AND combos = 20 THEN 'INFO' ELSE 'HIGH' END AS severity FROM r
