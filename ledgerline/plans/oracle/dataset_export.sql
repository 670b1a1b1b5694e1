WITH r AS (SELECT DISTINCT * FROM caseload_reports WHERE report_month BETWEEN '2023-01' AND '2023-06'),
m AS (SELECT r.*, x.county_fips, x.region_code FROM r JOIN county_crosswalk x ON x.agency_code = r.agency_code AND upper(x.county_name) = upper(regexp_replace(r.county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))
SELECT agency_code, region_code, report_month, count(DISTINCT county_fips) AS counties, CAST(sum(case_count) AS BIGINT) AS case_count,
  CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS total_snap_payments FROM m GROUP BY 1,2,3
