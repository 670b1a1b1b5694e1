WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), h AS (SELECT source_path, cells AS hc FROM ec WHERE sheet_idx = 0 AND row_idx = 1)
SELECT e.source_path, e.row_idx FROM ec e JOIN h USING (source_path) WHERE e.sheet_idx = 0 AND e.row_idx BETWEEN 2 AND 11 AND e.cells = h.hc
