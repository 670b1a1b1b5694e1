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
), s AS (
  SELECT agency_code, source_file, row_idx, report_month, CASE WHEN county_name IS NULL THEN NULL WHEN regexp_matches(regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ''), '(\p{L})[¹1]$', '\1'), '^Mc\p{L}') THEN 'Mc' || upper(substr(regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ''), '(\p{L})[¹1]$', '\1'), 3, 1)) || substr(regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ''), '(\p{L})[¹1]$', '\1'), 4) ELSE regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ''), '(\p{L})[¹1]$', '\1') END AS county_name,
    regexp_replace(case_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS case_count, regexp_replace(eligible_individual_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_individual_count, regexp_replace(eligible_under_5_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_under_5_count, regexp_replace(eligible_5_17_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_5_17_count, regexp_replace(eligible_18_59_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_18_59_count, regexp_replace(eligible_60_64_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_60_64_count, regexp_replace(eligible_65_plus_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS eligible_65_plus_count,
    translate(regexp_replace(total_snap_payments, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '$,', '') AS total_snap_payments,
    translate(regexp_replace(avg_payment_per_case, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '$,', '') AS avg_payment_per_case
  FROM bronze
), p AS (
  SELECT agency_code, source_file, row_idx, report_month, county_name,
    replace(regexp_replace(case_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_case_count, replace(regexp_replace(eligible_individual_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_individual_count, replace(regexp_replace(eligible_under_5_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_under_5_count, replace(regexp_replace(eligible_5_17_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_5_17_count, replace(regexp_replace(eligible_18_59_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_18_59_count, replace(regexp_replace(eligible_60_64_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_60_64_count, replace(regexp_replace(eligible_65_plus_count, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS _t_eligible_65_plus_count,
    regexp_replace(total_snap_payments, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _s_money, regexp_replace(regexp_replace(total_snap_payments, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[$,]', '', 'g') AS _t_money, regexp_replace(regexp_replace(avg_payment_per_case, '[$,]', '', 'g'), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _t_avg
  FROM s
)
SELECT agency_code, source_file, row_idx, report_month, county_name,
  CASE WHEN regexp_full_match(_t_case_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_case_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_case_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_case_count AS DECIMAL(38,10))) AS BIGINT) END AS case_count, CASE WHEN regexp_full_match(_t_eligible_individual_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_individual_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_individual_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_individual_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_individual_count, CASE WHEN regexp_full_match(_t_eligible_under_5_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_under_5_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_under_5_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_under_5_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_under_5_count, CASE WHEN regexp_full_match(_t_eligible_5_17_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_5_17_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_5_17_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_5_17_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_5_17_count, CASE WHEN regexp_full_match(_t_eligible_18_59_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_18_59_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_18_59_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_18_59_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_18_59_count, CASE WHEN regexp_full_match(_t_eligible_60_64_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_60_64_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_60_64_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_60_64_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_60_64_count, CASE WHEN regexp_full_match(_t_eligible_65_plus_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_65_plus_count AS DECIMAL(38,10)) = floor(TRY_CAST(_t_eligible_65_plus_count AS DECIMAL(38,10))) THEN TRY_CAST(floor(TRY_CAST(_t_eligible_65_plus_count AS DECIMAL(38,10))) AS BIGINT) END AS eligible_65_plus_count,
  CASE WHEN regexp_full_match(_t_money, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(round_even(TRY_CAST(_t_money AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS total_snap_payments,
  CASE WHEN regexp_full_match(_t_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(_t_avg AS DOUBLE) END AS avg_payment_per_case,
  list_filter([CASE WHEN coalesce(regexp_full_match(_t_case_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_case_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_case_count AS DECIMAL(38,10))), false) THEN 'case_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_individual_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_individual_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_individual_count AS DECIMAL(38,10))), false) THEN 'eligible_individual_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_under_5_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_under_5_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_under_5_count AS DECIMAL(38,10))), false) THEN 'eligible_under_5_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_5_17_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_5_17_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_5_17_count AS DECIMAL(38,10))), false) THEN 'eligible_5_17_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_18_59_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_18_59_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_18_59_count AS DECIMAL(38,10))), false) THEN 'eligible_18_59_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_60_64_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_60_64_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_60_64_count AS DECIMAL(38,10))), false) THEN 'eligible_60_64_count' END, CASE WHEN coalesce(regexp_full_match(_t_eligible_65_plus_count, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(_t_eligible_65_plus_count AS DECIMAL(38,10)) <> floor(TRY_CAST(_t_eligible_65_plus_count AS DECIMAL(38,10))), false) THEN 'eligible_65_plus_count' END, CASE WHEN coalesce(_s_money <> '' AND NOT regexp_full_match(_t_money, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'total_snap_payments' END], lambda x: x IS NOT NULL) AS conversion_errors
FROM p
