WITH bronze AS (
WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), wf AS (SELECT DISTINCT agency_code, source_path FROM ec WHERE (regexp_matches(lower(regexp_extract(source_path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(source_path, '[^/]*$', 0), '~$'))),
ss AS (SELECT source_path, count(DISTINCT sheet_idx) AS sheet_count,
  min(sheet_idx) FILTER (WHERE replace(upper(regexp_replace(sheet_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ' ', '') = 'SNAPCNTYWEBDATA') AS m, min(sheet_idx) AS a FROM ec WHERE source_path IN (SELECT source_path FROM wf) GROUP BY 1),
sel AS (SELECT source_path, sheet_count, CAST(coalesce(m, CASE WHEN sheet_count = 1 THEN a END) AS INT) AS chosen_sheet_idx,
  CASE WHEN m IS NOT NULL THEN 'MATCHED' WHEN sheet_count = 1 THEN 'ONLY_SHEET' ELSE 'NO_SHEET' END AS status FROM ss),
pk AS (SELECT e.* FROM ec e JOIN sel ON sel.source_path = e.source_path AND e.sheet_idx = sel.chosen_sheet_idx),
s AS (SELECT source_path, min(row_idx) FILTER (WHERE row_idx >= 2 AND coalesce(starts_with(cells[1], 'State Total'), false)) AS t FROM pk GROUP BY 1),
ok AS (SELECT source_path, t, CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month FROM s WHERE t IS NOT NULL AND CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL)
SELECT pk.agency_code, regexp_extract(pk.source_path, '[^/]*$', 0) AS source_file, pk.row_idx, ok.report_month,
  pk.cells[1] AS county_name, pk.cells[2] AS case_count, pk.cells[3] AS eligible_individual_count, pk.cells[4] AS eligible_under_5_count, pk.cells[5] AS eligible_5_17_count, pk.cells[6] AS eligible_18_59_count, pk.cells[7] AS eligible_60_64_count, pk.cells[8] AS eligible_65_plus_count, pk.cells[9] AS total_snap_payments, pk.cells[10] AS avg_payment_per_case
FROM pk JOIN ok USING (source_path) WHERE pk.row_idx >= 2 AND pk.row_idx <= ok.t
),
f AS (SELECT agency_code, source_file, list_transform([county_name, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count, eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_snap_payments, avg_payment_per_case], lambda x: coalesce(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS v FROM bronze),
g AS (SELECT *, len(list_filter(v, lambda x: x <> '')) = 0 AS blank, upper(v[1]) IN ('STATE TOTAL','STATE TOTAL1','STATE TOTAL¹','STATE OFFICE','CALL CENTERS') AS excluded,
  list_transform(v, lambda x: regexp_replace(x, '\s+', ' ', 'g')) = ['County Name', 'Number of Cases', 'Number of Eligible Individuals', 'Individuals: Ages < 5', 'Individuals: Ages 5 - 17', 'Individuals: Ages 18 - 59', 'Individuals: Ages 60 - 64', 'Individuals: Ages 65 +', 'Total SNAP Payments', 'Avg Payment / Case'] AS header FROM f),
sections AS (WITH tc AS (SELECT DISTINCT * FROM timeliness_cells), ok AS (SELECT DISTINCT source_path, CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month FROM tc
  WHERE (regexp_matches(lower(regexp_extract(source_path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(source_path, '[^/]*$', 0), '~$')) AND CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL)
SELECT tc.agency_code, regexp_extract(tc.source_path, '[^/]*$', 0) AS source_file, tc.row_idx, ok.report_month, tc.cells FROM tc JOIN ok USING (source_path) WHERE tc.sheet_idx = 0),
detail AS (WITH tc AS (SELECT DISTINCT * FROM timeliness_cells), f AS (SELECT source_path, row_idx, list_transform(cells, lambda x: coalesce(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS s FROM tc WHERE sheet_idx = 0),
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
  nullif(v1, '') AS disposed, nullif(v2, '') AS timely, nullif(v3, '') AS percent FROM rows WHERE row_idx = t0 OR row_idx = t1)
SELECT * FROM detail)
SELECT agency_code, source_file, 'table' AS layout, count(*) AS rows_in, count(*) FILTER (WHERE blank) AS empty_removed, count(*) FILTER (WHERE excluded) AS entities_removed,
  count(*) FILTER (WHERE header) AS repeated_headers,
  list_filter([CASE WHEN max(v[1]) = '' THEN 'county_name' END, CASE WHEN max(v[2]) = '' THEN 'case_count' END, CASE WHEN max(v[3]) = '' THEN 'eligible_individual_count' END, CASE WHEN max(v[4]) = '' THEN 'eligible_under_5_count' END, CASE WHEN max(v[5]) = '' THEN 'eligible_5_17_count' END, CASE WHEN max(v[6]) = '' THEN 'eligible_18_59_count' END, CASE WHEN max(v[7]) = '' THEN 'eligible_60_64_count' END, CASE WHEN max(v[8]) = '' THEN 'eligible_65_plus_count' END, CASE WHEN max(v[9]) = '' THEN 'total_snap_payments' END, CASE WHEN max(v[10]) = '' THEN 'avg_payment_per_case' END], lambda x: x IS NOT NULL) AS blank_columns,
  count(*) FILTER (WHERE NOT blank AND NOT excluded) AS rows_out
FROM g GROUP BY 1, 2
UNION ALL
SELECT agency_code, source_file, 'sections', count(*), count(*) FILTER (WHERE len(list_filter(cells, lambda x: coalesce(regexp_replace(x, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '')) = 0), 0, 0, [],
  (SELECT count(*) FROM detail WHERE regexp_extract(detail.source_path, '[^/]*$', 0) = sections.source_file AND split_part(detail.source_path, '/', 2) = sections.agency_code)
FROM sections GROUP BY 1, 2
