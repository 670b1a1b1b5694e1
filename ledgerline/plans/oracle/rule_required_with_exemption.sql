SELECT agency_code, reporting_month, count(*) FILTER (WHERE (processing_type IS NULL OR region IS NULL OR reporting_month IS NULL OR source_file IS NULL)) AS identity_missing,
  count(*) FILTER (WHERE NOT (processing_type IS NULL OR region IS NULL OR reporting_month IS NULL OR source_file IS NULL) AND (disposed_count IS NULL OR timely_count IS NULL) AND NOT coalesce(upper(region) = 'MEPD', false)) AS counts_missing,
  count(*) FILTER (WHERE coalesce(upper(region) = 'MEPD', false) AND (disposed_count IS NULL OR timely_count IS NULL)) AS exempt FROM processing_reports GROUP BY 1,2
