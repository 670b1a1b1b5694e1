SELECT county_fips, agency_code, county_name, region_code FROM county_crosswalk
WHERE region_code IS NULL OR region_code NOT IN ('01','02','03','04','05','06','07','08','09','10','11')
