SELECT * FROM monitoring_results WHERE status IN ('WARN','FAIL')
