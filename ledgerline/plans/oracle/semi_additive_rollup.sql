WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), m AS (
  SELECT agency_code, reporting_month, CAST(sum(case_count) AS BIGINT) AS cases, sum(total_snap_payments) AS payments
  FROM matched GROUP BY ALL)
SELECT agency_code, substr(reporting_month,1,4) || '-Q' || CAST((CAST(substr(reporting_month,6,2) AS INT)+2)//3 AS VARCHAR) AS quarter,
  count(*) AS months, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, arg_max(cases, reporting_month) AS cases_last,
  avg(CAST(cases AS DOUBLE)) AS cases_mean
FROM m GROUP BY ALL
