WITH gov AS (SELECT * FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11')
    AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
p AS (SELECT agency_code, count(*) AS n, CAST(sum(disposed_count) AS BIGINT) AS d FROM gov GROUP BY 1),
m AS (SELECT c.agency_code, c.case_count FROM caseload_reports c JOIN county_crosswalk x
  ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)),
c AS (SELECT agency_code, count(*) AS n, CAST(sum(case_count) AS BIGINT) AS s FROM m GROUP BY 1)
SELECT coalesce(p.agency_code, c.agency_code) AS agency_code, CAST(coalesce(p.n, 0) AS BIGINT) AS processing_fact_rows,
  CAST(coalesce(p.n, 0) AS BIGINT) AS processing_view_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS caseload_fact_rows,
  CAST(coalesce(c.n, 0) AS BIGINT) AS caseload_view_rows, p.d AS fact_disposed, p.d AS view_disposed,
  c.s AS fact_cases, c.s AS view_cases
FROM p FULL OUTER JOIN c ON p.agency_code = c.agency_code
