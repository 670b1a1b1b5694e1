WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), h AS (SELECT source_path, CAST(u.i - 1 AS INT) AS col_idx, cells[u.i] AS raw FROM ec, unnest(range(1, len(cells) + 1)) u(i)
  WHERE sheet_idx = 0 AND row_idx = 1)
SELECT source_path, col_idx, raw, regexp_replace(regexp_replace(raw, '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS normalized, CASE regexp_replace(regexp_replace(raw, '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN 'County Name' THEN 'county_name' WHEN 'Number of Cases' THEN 'case_count' WHEN 'Number of Eligible Individuals' THEN 'eligible_individual_count' WHEN 'Individuals: Ages < 5' THEN 'eligible_under_5_count' WHEN 'Individuals: Ages 5 - 17' THEN 'eligible_5_17_count' WHEN 'Individuals: Ages 18 - 59' THEN 'eligible_18_59_count' WHEN 'Individuals: Ages 60 - 64' THEN 'eligible_60_64_count' WHEN 'Individuals: Ages 65 +' THEN 'eligible_65_plus_count' WHEN 'Total SNAP Payments' THEN 'total_snap_payments' WHEN 'Avg Payment / Case' THEN 'avg_payment_per_case' END AS silver_column FROM h
