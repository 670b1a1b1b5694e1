WITH tc AS (SELECT DISTINCT * FROM timeliness_cells), f AS (SELECT source_path, row_idx, list_transform(cells, lambda x: coalesce(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS s FROM tc WHERE sheet_idx = 0),
fl AS (SELECT *, list_contains(list_transform(s, lambda x: upper(x)), 'SNAP FOOD BENEFITS APPLICATIONS') AS a0,
  list_contains(list_transform(s, lambda x: upper(x)), 'SNAP FOOD BENEFITS REDETERMINATIONS') AS a1,
  list_filter(s, lambda x: x <> '') = ['Region','Disposed','Timely','Percent'] AS hd, upper(coalesce(s[1], '')) = 'TOTAL' AS tt,
  coalesce(s[1], '') AS v0, coalesce(s[2], '') AS v1, coalesce(s[3], '') AS v2, coalesce(s[4], '') AS v3 FROM f),
st AS (SELECT source_path, min(row_idx) FILTER (WHERE a0) AS s0, min(row_idx) FILTER (WHERE a1) AS s1,
  count(*) FILTER (WHERE a0) AS n0, count(*) FILTER (WHERE a1) AS n1 FROM fl GROUP BY 1),
st2 AS (SELECT *, CASE WHEN s1 > s0 THEN s1 ELSE 9e18 END AS e0, CASE WHEN s0 > s1 THEN s0 ELSE 9e18 END AS e1 FROM st),
hh AS (SELECT st2.*, (SELECT min(row_idx) FROM fl WHERE fl.source_path = st2.source_path AND hd AND row_idx > s0 AND row_idx < e0) AS h0,
  (SELECT min(row_idx) FROM fl WHERE fl.source_path = st2.source_path AND hd AND row_idx > s1 AND row_idx < e1) AS h1 FROM st2),
bd AS (SELECT hh.*, (SELECT min(row_idx) FROM fl WHERE fl.source_path = hh.source_path AND tt AND row_idx > h0 AND row_idx < e0) AS t0,
  (SELECT min(row_idx) FROM fl WHERE fl.source_path = hh.source_path AND tt AND row_idx > h1 AND row_idx < e1) AS t1 FROM hh),
good AS (SELECT * FROM bd WHERE n0 = 1 AND n1 = 1 AND h0 IS NOT NULL AND h1 IS NOT NULL),
rows AS (SELECT fl.*, CASE WHEN fl.row_idx > h1 AND fl.row_idx < coalesce(t1, e1) THEN 1
   WHEN fl.row_idx > h0 AND fl.row_idx < coalesce(t0, e0) THEN 0 END AS sec, good.t0, good.t1
  FROM fl JOIN good USING (source_path)),
detail AS (SELECT source_path, row_idx, CASE sec WHEN 0 THEN 'Applications' ELSE 'Redeterminations' END AS processing_type,
  v0 AS region, nullif(v1, '') AS disposed, nullif(v2, '') AS timely, nullif(v3, '') AS percent FROM rows
  WHERE sec IS NOT NULL AND NOT (v0 = '' AND v1 = '' AND v2 = '' AND v3 = '') AND upper(v0) <> 'REGION'
  AND NOT (starts_with(upper(v0), 'NOTE') OR starts_with(upper(v0), 'DEFINITION') OR starts_with(upper(v1), 'NOTE') OR starts_with(upper(v1), 'DEFINITION'))
  AND v0 <> '' AND replace(upper(v0), ' ', '') NOT IN ('(BLANK)', 'UNKNOWN')),
totals AS (SELECT source_path, CASE WHEN row_idx = t0 THEN 'Applications' ELSE 'Redeterminations' END AS processing_type, row_idx,
  nullif(v1, '') AS disposed, nullif(v2, '') AS timely, nullif(v3, '') AS percent FROM rows WHERE row_idx = t0 OR row_idx = t1),
ds AS (SELECT source_path, processing_type, TRY_CAST(sum(CASE WHEN regexp_full_match(replace(regexp_replace(disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS BIGINT) AS dd, TRY_CAST(sum(CASE WHEN regexp_full_match(replace(regexp_replace(timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS BIGINT) AS dt FROM detail GROUP BY 1,2)
SELECT t.source_path, t.processing_type, ds.dd AS detail_disposed, CASE WHEN regexp_full_match(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END AS total_disposed, CASE WHEN regexp_full_match(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(t.disposed, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END - ds.dd AS diff_disposed,
  ds.dt AS detail_timely, CASE WHEN regexp_full_match(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END AS total_timely, CASE WHEN regexp_full_match(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)) = floor(TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10)))
  THEN TRY_CAST(floor(TRY_CAST(replace(regexp_replace(t.timely, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38,10))) AS BIGINT) END - ds.dt AS diff_timely
FROM totals t LEFT JOIN ds USING (source_path, processing_type)
