SELECT agency_code, upper(trim(county_name)) AS name_key, count(*) AS rows
FROM county_crosswalk GROUP BY ALL HAVING count(*) > 1
