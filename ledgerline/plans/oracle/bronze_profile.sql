SELECT source_path, 'eligibility' AS dataset, count(DISTINCT sheet_idx) AS sheets, count(*) AS rows, CAST(max(len(cells)) AS INT) AS max_cells,
  CAST(sum(len(cells)) AS BIGINT) AS total_cells, CAST(sum(len(list_filter(cells, lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))) AS BIGINT) AS blank_cells,
  count(DISTINCT CASE WHEN regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS distinct_first,
  CASE WHEN sum(len(cells)) <> 0 THEN CAST(sum(len(list_filter(cells, lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))) AS DOUBLE) / sum(len(cells)) END AS blank_share
FROM (SELECT DISTINCT * FROM eligibility_cells) GROUP BY 1
UNION ALL
SELECT source_path, 'timeliness' AS dataset, count(DISTINCT sheet_idx) AS sheets, count(*) AS rows, CAST(max(len(cells)) AS INT) AS max_cells,
  CAST(sum(len(cells)) AS BIGINT) AS total_cells, CAST(sum(len(list_filter(cells, lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))) AS BIGINT) AS blank_cells,
  count(DISTINCT CASE WHEN regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS distinct_first,
  CASE WHEN sum(len(cells)) <> 0 THEN CAST(sum(len(list_filter(cells, lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))) AS DOUBLE) / sum(len(cells)) END AS blank_share
FROM (SELECT DISTINCT * FROM timeliness_cells) GROUP BY 1
