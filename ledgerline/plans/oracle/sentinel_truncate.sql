WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), s AS (SELECT source_path, min(row_idx) FILTER (WHERE row_idx >= 2 AND coalesce(starts_with(cells[1], 'State Total'), false)) AS t,
  count(*) FILTER (WHERE row_idx >= 2) AS r2 FROM ec WHERE sheet_idx = 0 GROUP BY 1),
c AS (SELECT e.source_path, s.t, count(*) FILTER (WHERE e.row_idx >= 2 AND e.row_idx <= s.t) AS d, count(*) FILTER (WHERE e.row_idx > s.t) AS x
  FROM ec e JOIN s USING (source_path) WHERE e.sheet_idx = 0 GROUP BY 1,2)
SELECT source_path, t AS total_row_idx, CASE WHEN t IS NOT NULL THEN d END AS data_rows, CAST(coalesce(x, 0) AS BIGINT) AS dropped_rows FROM c
