WITH rh AS (SELECT run_id, min(agency_code) AS agency_code, min(run_timestamp) AS started, count(DISTINCT check_name) AS checks_run,
  list_sort(list_filter(['APPLICATION_TIMELINESS_ANOMALY','CASELOAD_COUNTY_FK_INTEGRITY','CASELOAD_VOLUME_ANOMALY','ELIGIBILITY_COUNTY_COMPLETENESS','ELIGIBILITY_MONTH_ARRIVAL','TIMELINESS_MONTH_ARRIVAL','TIMELINESS_REGION_TYPE_COMPLETENESS'], lambda c: NOT list_contains(list(DISTINCT check_name) FILTER (WHERE check_name IS NOT NULL), c))) AS missing_checks,
  coalesce(bool_or(status = 'FAIL'), false) AS failed FROM monitoring_results GROUP BY 1), ok AS (SELECT agency_code, max(started) AS last_success FROM rh WHERE NOT failed AND len(missing_checks) = 0 GROUP BY 1),
ag AS (SELECT DISTINCT agency_code FROM monitoring_results)
SELECT ag.agency_code, ok.last_success,
  ok.last_success IS NULL OR TIMESTAMPTZ '2025-01-20 00:00:00+00' - ok.last_success > INTERVAL 45 DAY AS overdue
FROM ag LEFT JOIN ok USING (agency_code)
