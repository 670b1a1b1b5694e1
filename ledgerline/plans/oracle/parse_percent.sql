WITH tc AS (SELECT DISTINCT * FROM timeliness_cells), raw AS (SELECT DISTINCT cells[4] AS raw FROM tc WHERE len(cells) >= 4 AND cells[4] IS NOT NULL),
p AS (SELECT raw, regexp_replace(raw, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, regexp_replace(replace(substr(regexp_replace(raw, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, length(regexp_replace(raw, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) - 1), ',', ''), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM raw)
SELECT raw,
  CASE WHEN t = '' THEN NULL WHEN ends_with(t, '%') THEN CASE WHEN regexp_full_match(body, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(body AS DOUBLE) / 100 END
       WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(t AS DOUBLE) BETWEEN 0 AND 1 THEN TRY_CAST(t AS DOUBLE) END AS value,
  CASE WHEN t = '' THEN NULL WHEN ends_with(t, '%') THEN CASE WHEN regexp_full_match(body, '[+-]?[0-9]+(\.[0-9]+)?') THEN NULL ELSE 'invalid' END
       WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(t AS DOUBLE) BETWEEN 0 AND 1 THEN NULL
       WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'ambiguous' ELSE 'invalid' END AS error FROM p
