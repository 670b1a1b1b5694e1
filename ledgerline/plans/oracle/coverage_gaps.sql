WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
months AS (SELECT strftime(d, '%Y-%m') AS reporting_month FROM range(DATE '2022-01-01', DATE '2023-07-01', INTERVAL 1 MONTH) t(d)),
per AS (SELECT county_fips, reporting_month, CAST(sum(case_count) AS BIGINT) AS cases FROM matched GROUP BY ALL),
g AS (SELECT x.county_fips, x.agency_code, m.reporting_month, p.cases, p.county_fips IS NOT NULL AS present
  FROM county_crosswalk x CROSS JOIN months m LEFT JOIN per p ON p.county_fips = x.county_fips AND p.reporting_month = m.reporting_month)
SELECT county_fips, agency_code, reporting_month,
  CASE WHEN NOT present THEN 'absent' WHEN cases IS NULL THEN 'null' ELSE 'zero' END AS state, cases
FROM g WHERE NOT present OR cases IS NULL OR cases = 0
