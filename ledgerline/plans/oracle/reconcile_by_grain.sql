WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
s AS (SELECT agency_code, upper(trim(county_name)) AS name_key, report_month, CAST(sum(case_count) AS BIGINT) AS cases,
  CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS pay FROM caseload_reports WHERE coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1,2,3),
g AS (SELECT agency_code, upper(cw_county_name) AS name_key, report_month, CAST(sum(case_count) AS BIGINT) AS cases,
  CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS pay FROM matched GROUP BY 1,2,3)
SELECT coalesce(s.agency_code, g.agency_code) AS agency_code, coalesce(s.name_key, g.name_key) AS name_key,
  coalesce(s.report_month, g.report_month) AS report_month, s.agency_code IS NOT NULL AS in_silver, g.agency_code IS NOT NULL AS in_gold,
  s.cases AS silver_cases, g.cases AS gold_cases, s.pay AS silver_payments, g.pay AS gold_payments
FROM s FULL OUTER JOIN g ON s.agency_code = g.agency_code AND s.name_key IS NOT DISTINCT FROM g.name_key AND s.report_month = g.report_month
WHERE (s.agency_code IS NULL) <> (g.agency_code IS NULL) OR s.cases IS DISTINCT FROM g.cases OR s.pay IS DISTINCT FROM g.pay
