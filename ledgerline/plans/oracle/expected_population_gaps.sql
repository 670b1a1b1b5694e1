WITH mc AS (SELECT DISTINCT agency_code, report_month AS month FROM caseload_reports WHERE coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
m AS (SELECT c.agency_code, c.report_month AS month, x.county_fips, count(*) AS n FROM caseload_reports c JOIN county_crosswalk x
  ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name)) WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1,2,3),
cty AS (SELECT mc.agency_code, mc.month, 'county' AS kind, x.county_fips AS member, coalesce(m.n, 0) AS rows
  FROM mc JOIN county_crosswalk x ON x.agency_code = mc.agency_code
  LEFT JOIN m ON m.agency_code = mc.agency_code AND m.month = mc.month AND m.county_fips = x.county_fips),
mp AS (SELECT DISTINCT agency_code, reporting_month AS month FROM processing_reports WHERE coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
mem AS (SELECT r || '|' || t AS member FROM (VALUES ('01'), ('02/09'), ('03'), ('04'), ('05'), ('06'), ('07'), ('08'), ('10'), ('11')) a(r)
  CROSS JOIN (VALUES ('Applications'), ('Redeterminations')) b(t)),
sp AS (SELECT agency_code, reporting_month AS month, region || '|' || processing_type AS member, count(*) AS n FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND processing_type IN ('Applications','Redeterminations') GROUP BY 1,2,3),
rt AS (SELECT mp.agency_code, mp.month, 'region_type' AS kind, mem.member, coalesce(sp.n, 0) AS rows FROM mp CROSS JOIN mem
  LEFT JOIN sp ON sp.agency_code = mp.agency_code AND sp.month = mp.month AND sp.member = mem.member),
a AS (SELECT * FROM cty UNION ALL SELECT * FROM rt)
SELECT agency_code, month, kind, member, CASE WHEN rows = 0 THEN 'missing' ELSE 'repeated' END AS state, CAST(rows AS BIGINT) AS rows
FROM a WHERE rows <> 1
