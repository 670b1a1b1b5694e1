WITH cl AS (
  SELECT c.agency_code, x.agency_code IS NOT NULL AS hit, x.region_code, c.report_month FROM caseload_reports c
  LEFT JOIN county_crosswalk x ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))),
a AS (SELECT agency_code, count(*) FILTER (WHERE NOT hit) AS cu, count(*) FILTER (WHERE hit AND region_code IS NULL) AS ru,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)) AS mc FROM cl GROUP BY 1),
p AS (SELECT agency_code, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)) AS mp,
  count(*) FILTER (WHERE region IS NULL OR region NOT IN ('01','02/09','03','04','05','06','07','08','10','11')) AS rg FROM processing_reports GROUP BY 1)
SELECT coalesce(a.agency_code, p.agency_code) AS agency_code, CAST(coalesce(cu,0) AS BIGINT) AS county_unmatched, CAST(coalesce(ru,0) AS BIGINT) AS region_unmatched,
  CAST(coalesce(mc,0) + coalesce(mp,0) AS BIGINT) AS month_invalid, CAST(coalesce(rg,0) AS BIGINT) AS region_ungoverned
FROM a FULL OUTER JOIN p ON a.agency_code = p.agency_code
