WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), dr AS (SELECT * FROM ec WHERE sheet_idx = 0 AND row_idx >= 2), w AS (SELECT source_path, max(len(cells)) AS width FROM dr GROUP BY 1),
pos AS (SELECT source_path, CAST(i AS INT) AS col_idx FROM w, range(0, width) t(i) WHERE width > 0),
used AS (SELECT DISTINCT source_path, CAST(u.i - 1 AS INT) AS col_idx FROM dr, unnest(range(1, len(cells) + 1)) u(i) WHERE cells[u.i] IS DISTINCT FROM ''),
h AS (SELECT source_path, cells AS hc FROM ec WHERE sheet_idx = 0 AND row_idx = 1)
SELECT p.source_path, p.col_idx, h.hc[p.col_idx + 1] AS header FROM pos p
LEFT JOIN used u ON u.source_path = p.source_path AND u.col_idx = p.col_idx LEFT JOIN h ON h.source_path = p.source_path
WHERE u.col_idx IS NULL
