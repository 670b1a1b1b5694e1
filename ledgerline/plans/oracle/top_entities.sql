WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), s AS (
  SELECT agency_code, county_fips, cw_county_name AS county_name, CAST(sum(case_count) AS BIGINT) AS cases
  FROM matched WHERE reporting_month = '2023-06' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY agency_code ORDER BY cases DESC NULLS LAST, county_fips) AS INT) AS position FROM s)
SELECT agency_code, position, county_fips, county_name, cases FROM r WHERE position <= 15
