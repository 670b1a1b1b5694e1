SELECT agency_code, processing_type, region, disposed_count, timely_count, reporting_month, source_file
FROM processing_reports
