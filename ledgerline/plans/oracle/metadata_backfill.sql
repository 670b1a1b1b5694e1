WITH p AS (SELECT DISTINCT source_file, reporting_month FROM processing_reports)
SELECT source_file, reporting_month,
  CASE WHEN coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN reporting_month ELSE CASE WHEN regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0) <> '' THEN substr(regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0),1,4) || '-' || substr(regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0),6,2) WHEN regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 1) <> '' THEN regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END END AS month,
  CASE WHEN coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'column' WHEN CASE WHEN regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0) <> '' THEN substr(regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0),1,4) || '-' || substr(regexp_extract(lower(source_file), '((?:19|20)[0-9]{2})[-_](0[1-9]|1[0-2])', 0),6,2) WHEN regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 1) <> '' THEN regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END IS NOT NULL THEN 'file' ELSE 'none' END AS source
FROM p
