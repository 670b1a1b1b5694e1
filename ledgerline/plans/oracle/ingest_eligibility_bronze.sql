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
