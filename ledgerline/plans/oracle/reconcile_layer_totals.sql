WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), ag AS (SELECT DISTINCT agency_code FROM caseload_reports),
s AS (SELECT agency_code, count(*) AS rows, CAST(sum(case_count) AS BIGINT) AS cc, CAST(sum(eligible_individual_count) AS BIGINT) AS ei,
  CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS tp FROM caseload_reports WHERE coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1),
g AS (SELECT agency_code, count(*) AS rows, CAST(sum(case_count) AS BIGINT) AS cc, CAST(sum(eligible_individual_count) AS BIGINT) AS ei,
  CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS tp FROM matched GROUP BY 1)
SELECT ag.agency_code, 'silver' AS layer, CAST(coalesce(s.rows,0) AS BIGINT) AS rows, s.cc AS case_count, s.ei AS eligible_individual_count, s.tp AS total_snap_payments
FROM ag LEFT JOIN s USING (agency_code)
UNION ALL
SELECT ag.agency_code, 'gold', CAST(coalesce(g.rows,0) AS BIGINT), g.cc, g.ei, g.tp FROM ag LEFT JOIN g USING (agency_code)
