WITH rh AS (SELECT run_id, min(agency_code) AS agency_code, min(run_timestamp) AS started, count(DISTINCT check_name) AS checks_run,
  list_sort(list_filter(['APPLICATION_TIMELINESS_ANOMALY','CASELOAD_COUNTY_FK_INTEGRITY','CASELOAD_VOLUME_ANOMALY','ELIGIBILITY_COUNTY_COMPLETENESS','ELIGIBILITY_MONTH_ARRIVAL','TIMELINESS_MONTH_ARRIVAL','TIMELINESS_REGION_TYPE_COMPLETENESS'], lambda c: NOT list_contains(list(DISTINCT check_name) FILTER (WHERE check_name IS NOT NULL), c))) AS missing_checks,
  coalesce(bool_or(status = 'FAIL'), false) AS failed FROM monitoring_results GROUP BY 1) SELECT * FROM rh
