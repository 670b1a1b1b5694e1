SELECT agency_code, upper(trim(county_name)) AS name_key, report_month, count(*) AS rows,
  count(DISTINCT (county_name, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count,
    eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_snap_payments, avg_payment_per_case, source_file)) AS distinct_rows,
  count(DISTINCT (county_name, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count,
    eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_snap_payments, avg_payment_per_case, source_file)) > 1 AS conflicting
FROM caseload_reports GROUP BY agency_code, upper(trim(county_name)), report_month HAVING count(*) > 1
