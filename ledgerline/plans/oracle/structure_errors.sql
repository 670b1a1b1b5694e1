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
  nullif(v1, '') AS disposed, nullif(v2, '') AS timely, nullif(v3, '') AS percent FROM rows WHERE row_idx = t0 OR row_idx = t1), ec AS (SELECT DISTINCT * FROM eligibility_cells), ss AS (SELECT source_path, count(DISTINCT sheet_idx) AS sheet_count,
  min(sheet_idx) FILTER (WHERE replace(upper(regexp_replace(sheet_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ' ', '') = 'SNAPCNTYWEBDATA') AS m, min(sheet_idx) AS a FROM ec GROUP BY 1),
sel AS (SELECT source_path, sheet_count, CAST(coalesce(m, CASE WHEN sheet_count = 1 THEN a END) AS INT) AS chosen_sheet_idx,
  CASE WHEN m IS NOT NULL THEN 'MATCHED' WHEN sheet_count = 1 THEN 'ONLY_SHEET' ELSE 'NO_SHEET' END AS status FROM ss),
files AS (SELECT DISTINCT source_path FROM tc),
b AS (SELECT files.source_path, coalesce(n0,0) AS n0, coalesce(n1,0) AS n1, h0, h1 FROM files LEFT JOIN bd USING (source_path)),
r AS (
  SELECT source_path, 'SECTION_REPEATED:Applications' AS reason FROM b WHERE n0 > 1
  UNION ALL SELECT source_path, 'SECTION_MISSING:Applications' FROM b WHERE n0 = 0
  UNION ALL SELECT source_path, 'HEADER_MISSING:Applications' FROM b WHERE n0 = 1 AND h0 IS NULL
  UNION ALL SELECT source_path, 'SECTION_REPEATED:Redeterminations' FROM b WHERE n1 > 1
  UNION ALL SELECT source_path, 'SECTION_MISSING:Redeterminations' FROM b WHERE n1 = 0
  UNION ALL SELECT source_path, 'HEADER_MISSING:Redeterminations' FROM b WHERE n1 = 1 AND h1 IS NULL
  UNION ALL SELECT source_path, 'NO_DETAIL_ROWS' FROM good WHERE source_path NOT IN (SELECT source_path FROM detail)
  UNION ALL SELECT source_path, 'NO_PERIOD' FROM files WHERE CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NULL
  UNION ALL SELECT source_path, 'NO_SHEET' FROM sel WHERE status = 'NO_SHEET'
  UNION ALL SELECT sel.source_path, 'NO_STATE_TOTAL' FROM sel WHERE status <> 'NO_SHEET' AND NOT EXISTS (
    SELECT 1 FROM ec WHERE ec.source_path = sel.source_path AND ec.sheet_idx = sel.chosen_sheet_idx AND ec.row_idx >= 2 AND coalesce(starts_with(ec.cells[1], 'State Total'), false))
  UNION ALL SELECT DISTINCT source_path, 'NO_PERIOD' FROM ec WHERE CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NULL)
SELECT * FROM r
