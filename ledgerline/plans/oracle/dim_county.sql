SELECT CAST(row_number() OVER (ORDER BY county_fips) AS BIGINT) AS county_key, county_fips, agency_code, county_name, region_code
FROM county_crosswalk
