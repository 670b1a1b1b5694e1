WITH p AS (SELECT agency_code, count(*) FILTER (WHERE disposed_count = 0) AS z FROM processing_reports GROUP BY 1),
c AS (SELECT agency_code, count(*) FILTER (WHERE case_count = 0) AS z FROM caseload_reports GROUP BY 1)
SELECT coalesce(p.agency_code, c.agency_code) AS agency_code, CAST(coalesce(p.z,0) AS BIGINT) AS zero_disposed,
  CAST(coalesce(c.z,0) AS BIGINT) AS zero_cases FROM p FULL OUTER JOIN c ON p.agency_code = c.agency_code
