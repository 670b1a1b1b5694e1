WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)) SELECT agency_code, region_code, count(*) AS rows FROM matched GROUP BY 1,2
