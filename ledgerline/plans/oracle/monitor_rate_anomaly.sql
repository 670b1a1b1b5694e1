WITH t AS (SELECT agency_code, reporting_month, sum(timely_count) AS tt, sum(disposed_count) AS dd, (CAST(substr(reporting_month,1,4) AS INT)*12 + CAST(substr(reporting_month,6,2) AS INT) - 1) AS mi
  FROM processing_reports WHERE processing_type = 'Applications' AND region IS NOT NULL AND region NOT IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1,2),
b AS (SELECT t.*, (SELECT sum(p.tt) FROM t p WHERE p.agency_code = t.agency_code AND p.mi BETWEEN t.mi - 3 AND t.mi - 1) AS bt,
  (SELECT sum(p.dd) FROM t p WHERE p.agency_code = t.agency_code AND p.mi BETWEEN t.mi - 3 AND t.mi - 1) AS bd FROM t),
c AS (SELECT *, CASE WHEN dd <> 0 THEN CAST(tt AS DOUBLE)/CAST(dd AS DOUBLE) END AS rate,
  CASE WHEN bd <> 0 THEN CAST(bt AS DOUBLE)/CAST(bd AS DOUBLE) END AS baseline,
  coalesce(dd <> 0 AND bd <> 0 AND abs(tt*bd - bt*dd) * 10 >= abs(dd*bd), false) AS warn FROM b)
SELECT agency_code, reporting_month, rate, baseline, CASE WHEN rate IS NOT NULL AND baseline IS NOT NULL THEN (CASE WHEN (CAST(dd AS HUGEINT)*bd) <> 0 THEN sign((CAST(tt AS HUGEINT)*bd - CAST(bt AS HUGEINT)*dd) * 100) * sign(CAST(dd AS HUGEINT)*bd) * ((abs(CAST((CAST(tt AS HUGEINT)*bd - CAST(bt AS HUGEINT)*dd) * 100 AS HUGEINT)) * 200 + abs(CAST(CAST(dd AS HUGEINT)*bd AS HUGEINT))) // (2 * abs(CAST(CAST(dd AS HUGEINT)*bd AS HUGEINT)))) / 100.0 END) END AS diff_points,
  CASE WHEN warn THEN 'WARN' ELSE 'PASS' END AS status, CASE WHEN warn THEN 'MEDIUM' ELSE 'INFO' END AS severity FROM c
