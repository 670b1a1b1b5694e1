WITH k AS (SELECT DISTINCT agency_code, upper(county_name) AS key FROM county_crosswalk),
o AS (SELECT c.agency_code, count(*) FILTER (WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AND k.key IS NULL) AS orphans
  FROM caseload_reports c LEFT JOIN k ON k.agency_code = c.agency_code AND k.key = upper(trim(c.county_name)) GROUP BY 1)
SELECT agency_code, orphans, CASE WHEN orphans = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN orphans = 0 THEN 'INFO' ELSE 'HIGH' END AS severity FROM o
