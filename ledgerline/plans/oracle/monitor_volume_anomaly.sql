WITH t AS (SELECT agency_code, report_month, CAST(sum(case_count) AS BIGINT) AS total_cases, (CAST(substr(report_month,1,4) AS INT)*12 + CAST(substr(report_month,6,2) AS INT) - 1) AS mi
  FROM caseload_reports WHERE coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1,2),
b AS (SELECT t.*, (SELECT sum(p.total_cases) FROM t p WHERE p.agency_code = t.agency_code AND p.mi BETWEEN t.mi - 3 AND t.mi - 1) AS s,
  (SELECT count(p.total_cases) FROM t p WHERE p.agency_code = t.agency_code AND p.mi BETWEEN t.mi - 3 AND t.mi - 1) AS k FROM t),
c AS (SELECT *, CASE WHEN k > 0 THEN CAST(s AS DOUBLE) / k END AS baseline,
  coalesce(k > 0 AND s <> 0 AND abs(CAST(k AS HUGEINT) * total_cases - s) * 4 >= abs(s), false) AS warn FROM b)
SELECT agency_code, report_month, total_cases, baseline,
  (CASE WHEN (s) <> 0 THEN sign((CAST(k AS HUGEINT) * total_cases - s) * 100) * sign(s) * ((abs(CAST((CAST(k AS HUGEINT) * total_cases - s) * 100 AS HUGEINT)) * 200 + abs(CAST(s AS HUGEINT))) // (2 * abs(CAST(s AS HUGEINT)))) / 100.0 END) AS deviation_pct,
  CASE WHEN warn THEN 'WARN' ELSE 'PASS' END AS status, CASE WHEN warn THEN 'MEDIUM' ELSE 'INFO' END AS severity FROM c
