WITH k AS (SELECT DISTINCT agency_code, upper(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS key FROM county_crosswalk)
SELECT c.agency_code, c.county_name, count(*) AS rows, count(DISTINCT c.report_month) AS months
FROM caseload_reports c LEFT JOIN k ON k.agency_code = c.agency_code AND k.key = upper(regexp_replace(c.county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
WHERE k.key IS NULL GROUP BY 1,2
