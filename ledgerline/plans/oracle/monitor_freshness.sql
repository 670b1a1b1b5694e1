WITH ag AS (SELECT agency_code FROM caseload_reports UNION SELECT agency_code FROM processing_reports),
months AS (SELECT strftime(d, '%Y-%m') AS m FROM range(DATE '2022-01-01', DATE '2023-07-01', INTERVAL 1 MONTH) t(d)),
ds AS (SELECT * FROM (VALUES ('eligibility'), ('timeliness')) v(dataset)),
seen AS (SELECT DISTINCT agency_code, 'eligibility' AS dataset, report_month AS m FROM caseload_reports
  UNION SELECT DISTINCT agency_code, 'timeliness', reporting_month FROM processing_reports),
g AS (SELECT ag.agency_code, ds.dataset, months.m, seen.m IS NOT NULL AS ok FROM ag CROSS JOIN ds CROSS JOIN months
  LEFT JOIN seen ON seen.agency_code = ag.agency_code AND seen.dataset = ds.dataset AND seen.m = months.m)
SELECT agency_code, dataset, m AS reporting_month, CASE WHEN ok THEN 'ARRIVED' ELSE 'NOT ARRIVED' END AS actual_value,
  CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status, CASE WHEN ok THEN 'INFO' ELSE 'HIGH' END AS severity FROM g
