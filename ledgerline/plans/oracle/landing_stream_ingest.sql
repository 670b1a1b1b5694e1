SELECT file_id, path, agency_code, dataset, CASE WHEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month, modification_time AS arrived_at
FROM landing_files WHERE (regexp_matches(lower(regexp_extract(path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '~$'))
