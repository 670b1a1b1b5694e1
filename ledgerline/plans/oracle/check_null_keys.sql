SELECT 'caseload_reports' AS table_name, 'county_name' AS column_name, CAST(count(*) FILTER (WHERE county_name IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM caseload_reports
UNION ALL SELECT 'caseload_reports' AS table_name, 'report_month' AS column_name, CAST(count(*) FILTER (WHERE report_month IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM caseload_reports
UNION ALL SELECT 'caseload_reports' AS table_name, 'case_count' AS column_name, CAST(count(*) FILTER (WHERE case_count IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM caseload_reports
UNION ALL SELECT 'caseload_reports' AS table_name, 'eligible_individual_count' AS column_name, CAST(count(*) FILTER (WHERE eligible_individual_count IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM caseload_reports
UNION ALL SELECT 'caseload_reports' AS table_name, 'total_snap_payments' AS column_name, CAST(count(*) FILTER (WHERE total_snap_payments IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM caseload_reports
UNION ALL SELECT 'processing_reports' AS table_name, 'processing_type' AS column_name, CAST(count(*) FILTER (WHERE processing_type IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM processing_reports
UNION ALL SELECT 'processing_reports' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM processing_reports
UNION ALL SELECT 'processing_reports' AS table_name, 'reporting_month' AS column_name, CAST(count(*) FILTER (WHERE reporting_month IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM processing_reports
UNION ALL SELECT 'processing_reports' AS table_name, 'disposed_count' AS column_name, CAST(count(*) FILTER (WHERE disposed_count IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM processing_reports
UNION ALL SELECT 'processing_reports' AS table_name, 'timely_count' AS column_name, CAST(count(*) FILTER (WHERE timely_count IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM processing_reports
UNION ALL SELECT 'county_crosswalk' AS table_name, 'county_fips' AS column_name, CAST(count(*) FILTER (WHERE county_fips IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM county_crosswalk
UNION ALL SELECT 'county_crosswalk' AS table_name, 'county_name' AS column_name, CAST(count(*) FILTER (WHERE county_name IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM county_crosswalk
UNION ALL SELECT 'county_crosswalk' AS table_name, 'region_code' AS column_name, CAST(count(*) FILTER (WHERE region_code IS NULL) AS BIGINT) AS null_rows, count(*) AS total_rows FROM county_crosswalk
