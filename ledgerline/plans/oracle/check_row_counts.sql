SELECT 'dim_month' AS table_name, count(*) AS rows FROM (
WITH m AS (
  SELECT DISTINCT reporting_month FROM (SELECT report_month AS reporting_month FROM caseload_reports
  UNION ALL SELECT reporting_month FROM processing_reports) WHERE coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key, reporting_month, CAST(substr(reporting_month,1,4) AS INT) AS year,
  'Q' || CAST((CAST(substr(reporting_month,6,2) AS INT) + 2) // 3 AS VARCHAR) AS quarter,
  CAST(substr(reporting_month,6,2) AS INT) AS month_number,
  strftime(make_date(CAST(substr(reporting_month,1,4) AS INT), CAST(substr(reporting_month,6,2) AS INT), 1), '%b') AS month_name
FROM m
)
UNION ALL
SELECT 'dim_region' AS table_name, count(*) AS rows FROM (
SELECT agency_code, region_code, CAST(TRY_CAST(region_code AS INT) AS INT) AS region_number, 'Region ' || region_code AS region_name
FROM (SELECT DISTINCT agency_code, region_code FROM county_crosswalk WHERE region_code IS NOT NULL)
UNION ALL
SELECT agency_code, '02/09', 12, 'Region 02/09' FROM (SELECT DISTINCT agency_code FROM county_crosswalk)
)
UNION ALL
SELECT 'dim_county' AS table_name, count(*) AS rows FROM (
SELECT CAST(row_number() OVER (ORDER BY county_fips) AS BIGINT) AS county_key, county_fips, agency_code, county_name, region_code
FROM county_crosswalk
)
UNION ALL
SELECT 'fact_processing' AS table_name, count(*) AS rows FROM (
WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT agency_code, region_code, month_key, processing_type, disposed_count, timely_count FROM gov
)
UNION ALL
SELECT 'fact_caseload' AS table_name, count(*) AS rows FROM (
WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
SELECT county_fips, month_key, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count,
       eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_snap_payments FROM matched
)
