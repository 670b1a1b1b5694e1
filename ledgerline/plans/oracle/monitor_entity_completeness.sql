WITH e AS (SELECT agency_code, count(*) AS expected FROM county_crosswalk GROUP BY 1),
a AS (SELECT agency_code, report_month, count(DISTINCT upper(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS actual FROM caseload_reports GROUP BY 1,2)
SELECT a.agency_code, a.report_month, CAST(coalesce(e.expected, 0) AS BIGINT) AS expected, a.actual,
  CASE WHEN coalesce(e.expected,0) = a.actual THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN coalesce(e.expected,0) = a.actual THEN 'INFO' ELSE 'HIGH' END AS severity
FROM a LEFT JOIN e ON e.agency_code = a.agency_code
