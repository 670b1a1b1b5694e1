WITH tc AS (SELECT DISTINCT * FROM timeliness_cells), ok AS (SELECT DISTINCT source_path, CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month FROM tc
  WHERE (regexp_matches(lower(regexp_extract(source_path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(source_path, '[^/]*$', 0), '~$')) AND CASE WHEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL)
SELECT tc.agency_code, regexp_extract(tc.source_path, '[^/]*$', 0) AS source_file, tc.row_idx, ok.report_month, tc.cells FROM tc JOIN ok USING (source_path) WHERE tc.sheet_idx = 0
