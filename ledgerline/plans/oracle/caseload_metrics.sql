WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT agency_code, county_fips, cw_county_name AS county_name, region_code, reporting_month,
  CAST(substr(reporting_month,1,4) AS INT) AS year,
  'Q' || CAST((CAST(substr(reporting_month,6,2) AS INT) + 2) // 3 AS VARCHAR) AS quarter,
  strftime(make_date(CAST(substr(reporting_month,1,4) AS INT), CAST(substr(reporting_month,6,2) AS INT), 1), '%b') AS month_name,
  case_count, eligible_individual_count, total_snap_payments,
  CASE WHEN (case_count) <> 0 THEN CAST(total_snap_payments AS DOUBLE) / CAST(case_count AS DOUBLE) END AS payment_per_case
FROM matched
