WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), ss AS (SELECT source_path, count(DISTINCT sheet_idx) AS sheet_count,
  min(sheet_idx) FILTER (WHERE replace(upper(regexp_replace(sheet_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ' ', '') = 'SNAPCNTYWEBDATA') AS m, min(sheet_idx) AS a FROM ec GROUP BY 1),
sel AS (SELECT source_path, sheet_count, CAST(coalesce(m, CASE WHEN sheet_count = 1 THEN a END) AS INT) AS chosen_sheet_idx,
  CASE WHEN m IS NOT NULL THEN 'MATCHED' WHEN sheet_count = 1 THEN 'ONLY_SHEET' ELSE 'NO_SHEET' END AS status FROM ss) SELECT * FROM sel
