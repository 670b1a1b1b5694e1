WITH wm AS (SELECT *, regexp_extract(path, '[^/]*$', 0) AS file_name, CASE WHEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1) <> '' THEN regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 2) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(regexp_extract(lower(regexp_extract(path, '[^/]*$', 0)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})', 1),1,3)) AS VARCHAR), 2, '0') END AS report_month FROM landing_files WHERE (regexp_matches(lower(regexp_extract(path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '~$'))),
arr AS (SELECT agency_code, dataset, report_month, min(modification_time) AS arrived FROM wm WHERE report_month IS NOT NULL GROUP BY 1,2,3),
pairs AS (SELECT DISTINCT agency_code, dataset FROM wm),
months AS (SELECT strftime(d, '%Y-%m') AS report_month, d FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
g AS (SELECT p.agency_code, p.dataset, m.report_month, a.arrived,
  CAST(m.d + INTERVAL 1 MONTH + INTERVAL 15 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS due,
  CAST(m.d + INTERVAL 2 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS give_up
  FROM pairs p CROSS JOIN months m LEFT JOIN arr a ON a.agency_code = p.agency_code AND a.dataset = p.dataset AND a.report_month = m.report_month)
SELECT agency_code, dataset, report_month, arrived, due,
  CASE WHEN arrived IS NOT NULL AND arrived < due THEN 'ON_TIME' WHEN arrived IS NOT NULL THEN 'LATE'
       WHEN TIMESTAMPTZ '2025-01-20 00:00:00+00' < due THEN 'PENDING'
       WHEN TIMESTAMPTZ '2025-01-20 00:00:00+00' < give_up THEN 'WARN' ELSE 'FAIL' END AS status
FROM g
