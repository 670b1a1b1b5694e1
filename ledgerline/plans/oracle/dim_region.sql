SELECT agency_code, region_code, CAST(TRY_CAST(region_code AS INT) AS INT) AS region_number, 'Region ' || region_code AS region_name
FROM (SELECT DISTINCT agency_code, region_code FROM county_crosswalk WHERE region_code IS NOT NULL)
UNION ALL
SELECT agency_code, '02/09', 12, 'Region 02/09' FROM (SELECT DISTINCT agency_code FROM county_crosswalk)
