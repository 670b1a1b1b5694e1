SELECT agency_code, reporting_month, processing_type, region, disposed_count, timely_count FROM processing_reports
WHERE coalesce(disposed_count < 0, false) OR coalesce(timely_count < 0, false) OR coalesce(timely_count > disposed_count, false)
