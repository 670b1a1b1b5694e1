SELECT f.source_path, CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS file_month, t.tm AS title_month,
  CASE WHEN CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL AND t.tm IS NOT NULL THEN CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END = t.tm END AS agrees
FROM (SELECT DISTINCT source_path FROM eligibility_cells) f LEFT JOIN
  (SELECT DISTINCT source_path, CASE WHEN regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS tm FROM eligibility_cells WHERE sheet_idx = 0 AND row_idx = 0) t USING (source_path)
UNION ALL
SELECT f.source_path, CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS file_month, t.tm AS title_month,
  CASE WHEN CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL AND t.tm IS NOT NULL THEN CASE WHEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(f.source_path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END = t.tm END AS agrees
FROM (SELECT DISTINCT source_path FROM timeliness_cells) f LEFT JOIN
  (SELECT DISTINCT source_path, CASE WHEN regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(cells[1]), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS tm FROM timeliness_cells WHERE sheet_idx = 0 AND row_idx = 0) t USING (source_path)
