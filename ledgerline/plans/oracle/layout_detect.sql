WITH a AS (SELECT DISTINCT * FROM timeliness_cells UNION ALL SELECT DISTINCT * FROM eligibility_cells),
g AS (SELECT source_path, max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'TIMELINESS'))) THEN 1 ELSE 0 END) + max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'APPLICATIONS'))) THEN 1 ELSE 0 END) + max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'REDETERMINATIONS'))) THEN 1 ELSE 0 END) AS m,
  max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'REGION'))) THEN 1 ELSE 0 END) + max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'DISPOSED'))) THEN 1 ELSE 0 END) + max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'TIMELY'))) THEN 1 ELSE 0 END) + max(CASE WHEN list_bool_or(list_transform(cells, lambda x: contains(upper(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'PERCENT'))) THEN 1 ELSE 0 END) AS h FROM a GROUP BY 1)
SELECT source_path, m > 0 AND h >= 3 AS sectioned FROM g
