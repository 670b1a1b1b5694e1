WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), s AS (SELECT source_path, min(row_idx) FILTER (WHERE row_idx >= 2 AND coalesce(starts_with(cells[1], 'State Total'), false)) AS t FROM ec WHERE sheet_idx = 0 GROUP BY 1),
edr AS (SELECT e.* FROM ec e JOIN s USING (source_path) WHERE e.sheet_idx = 0 AND e.row_idx >= 2 AND (s.t IS NULL OR e.row_idx <= s.t))
SELECT source_path, count(*) AS rows_in, count(*) FILTER (WHERE coalesce(upper(regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('STATE TOTAL','STATE TOTAL1','STATE TOTAL¹','STATE OFFICE','CALL CENTERS'), false)) AS rows_excluded,
  count(*) - count(*) FILTER (WHERE coalesce(upper(regexp_replace(cells[1], '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('STATE TOTAL','STATE TOTAL1','STATE TOTAL¹','STATE OFFICE','CALL CENTERS'), false)) AS rows_out FROM edr GROUP BY 1
