WITH wm AS (SELECT *, regexp_extract(path, '[^/]*$', 0) AS file_name, CASE WHEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month FROM landing_files WHERE (regexp_matches(lower(regexp_extract(path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '~$')))
SELECT dataset, CAST(timezone('UTC', modification_time) AS DATE) AS arrival_date, count(*) AS files,
  count(*) FILTER (WHERE modification_time >= CAST(CAST(report_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 15 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_files
FROM wm WHERE report_month IS NOT NULL GROUP BY 1,2
