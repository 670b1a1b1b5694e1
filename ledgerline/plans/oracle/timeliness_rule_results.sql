WITH t AS (SELECT p.*, count(*) OVER (PARTITION BY agency_code, reporting_month, processing_type, region) AS grain_n FROM processing_reports p),
w AS (SELECT agency_code, count(*) FILTER (WHERE regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC','UNKNOWN')) AS wr,
  count(*) FILTER (WHERE region IS NOT NULL AND regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC','UNKNOWN') AND NOT regexp_full_match(regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}(/[0-9]{2})?')) AS mr FROM processing_reports GROUP BY 1)
SELECT agency_code, 'Timeliness Required Fields' AS rule, CASE WHEN count(*) FILTER (WHERE (processing_type IS NULL OR region IS NULL OR reporting_month IS NULL OR source_file IS NULL) OR ((disposed_count IS NULL OR timely_count IS NULL) AND NOT coalesce(upper(region) = 'MEPD', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE (processing_type IS NULL OR region IS NULL OR reporting_month IS NULL OR source_file IS NULL) OR ((disposed_count IS NULL OR timely_count IS NULL) AND NOT coalesce(upper(region) = 'MEPD', false))) AS failed_rows FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Source Percent Warning', CASE WHEN count(*) FILTER (WHERE source_percent IS NULL) = 0 THEN 'PASS' ELSE 'WARNING' END, count(*) FILTER (WHERE source_percent IS NULL) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Non-negative Counts', CASE WHEN count(*) FILTER (WHERE coalesce(disposed_count < 0,false) OR coalesce(timely_count < 0,false)) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE coalesce(disposed_count < 0,false) OR coalesce(timely_count < 0,false)) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Count Relationship', CASE WHEN count(*) FILTER (WHERE coalesce(timely_count > disposed_count, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE coalesce(timely_count > disposed_count, false)) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Zero Denominator Rule', CASE WHEN count(*) FILTER (WHERE coalesce(disposed_count = 0 AND timely_count > 0, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE coalesce(disposed_count = 0 AND timely_count > 0, false)) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Processing Type', CASE WHEN count(*) FILTER (WHERE NOT coalesce(regexp_replace(processing_type, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Applications','Redeterminations'), false)) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE NOT coalesce(regexp_replace(processing_type, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Applications','Redeterminations'), false)) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Region Warning' AS rule, CASE WHEN (CASE WHEN wr > 0 THEN wr ELSE mr END) = 0 THEN 'PASS' ELSE 'WARNING' END AS status, CAST(CASE WHEN wr > 0 THEN wr ELSE mr END AS BIGINT) AS failed_rows FROM w
UNION ALL SELECT agency_code, 'Timeliness Source Percent Reconciliation', CASE WHEN count(*) FILTER (WHERE coalesce(disposed_count > 0 AND timely_count IS NOT NULL AND source_percent IS NOT NULL AND abs(CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE) - source_percent) > 0.00005, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE coalesce(disposed_count > 0 AND timely_count IS NOT NULL AND source_percent IS NOT NULL AND abs(CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE) - source_percent) > 0.00005, false)) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Grain Uniqueness', CASE WHEN count(*) FILTER (WHERE grain_n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END, count(*) FILTER (WHERE grain_n > 1) FROM t GROUP BY 1
UNION ALL SELECT agency_code, 'Timeliness Total Reconciliation', 'PROFILE', CAST(0 AS BIGINT) FROM (SELECT DISTINCT agency_code FROM processing_reports)
