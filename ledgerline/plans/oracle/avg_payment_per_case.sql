WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT agency_code, CAST(sum(total_snap_payments) AS DECIMAL(28,2)) AS payments, CAST(sum(case_count) AS BIGINT) AS cases,
  CASE WHEN (sum(case_count)) <> 0 THEN CAST(sum(total_snap_payments) AS DOUBLE) / CAST(sum(case_count) AS DOUBLE) END AS avg_payment
FROM matched WHERE total_snap_payments IS NOT NULL AND case_count IS NOT NULL GROUP BY agency_code
