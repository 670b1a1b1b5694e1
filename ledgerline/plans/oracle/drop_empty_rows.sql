WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), dr AS (SELECT * FROM ec WHERE sheet_idx = 0 AND row_idx >= 2) SELECT source_path, count(*) AS data_rows,
  count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(cells, lambda x: x <> '')), false)) AS empty_rows,
  count(*) - count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(cells, lambda x: x <> '')), false)) AS kept_rows
FROM dr GROUP BY 1
