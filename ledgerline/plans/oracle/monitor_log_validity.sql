SELECT agency_code,
  count(*) FILTER (WHERE NOT coalesce(status IN ('PASS','WARN','FAIL'), false)) AS bad_status,
  count(*) FILTER (WHERE NOT coalesce(severity IN ('INFO','MEDIUM','HIGH'), false)) AS bad_severity,
  count(*) FILTER (WHERE run_id IS NULL OR run_timestamp IS NULL OR reporting_month IS NULL OR health_domain IS NULL
    OR check_name IS NULL OR status IS NULL OR severity IS NULL) AS missing_required
FROM monitoring_results GROUP BY 1
