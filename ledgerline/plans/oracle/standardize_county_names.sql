WITH ec AS (SELECT DISTINCT * FROM eligibility_cells),
raw AS (SELECT DISTINCT cells[1] AS raw FROM ec WHERE sheet_idx = 0 AND row_idx >= 2 AND cells[1] IS NOT NULL
  AND regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''),
t AS (SELECT raw, array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'),
  lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS titled FROM raw),
u AS (SELECT raw, regexp_replace(titled, '(\p{L})[¹1]$', '\1') AS unmarked FROM t)
SELECT raw, CASE WHEN regexp_matches(unmarked, '^Mc\p{L}') THEN 'Mc' || upper(substr(unmarked, 3, 1)) || substr(unmarked, 4)
  ELSE unmarked END AS standardized FROM u
