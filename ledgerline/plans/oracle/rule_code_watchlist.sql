WITH a AS (SELECT agency_code, reporting_month,
  count(*) FILTER (WHERE regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC','UNKNOWN')) AS watch_rows,
  count(*) FILTER (WHERE regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('CCC','DATA INT','MEPD','PERFORMANC','ST OFFICE','VIC','UNKNOWN') AND NOT regexp_full_match(regexp_replace(region, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}(/[0-9]{2})?')) AS malformed_rows
  FROM processing_reports WHERE region IS NOT NULL GROUP BY 1,2)
SELECT agency_code, reporting_month, CAST(watch_rows AS BIGINT) AS watch_rows, CAST(malformed_rows AS BIGINT) AS malformed_rows,
  CAST(CASE WHEN watch_rows > 0 THEN watch_rows ELSE malformed_rows END AS BIGINT) AS warned_rows FROM a
