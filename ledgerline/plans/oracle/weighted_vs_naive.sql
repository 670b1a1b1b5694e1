SELECT agency_code, reporting_month AS month, 'timeliness' AS metric,
  avg(CASE WHEN disposed_count > 0 AND timely_count IS NOT NULL THEN CAST(timely_count AS DOUBLE)/CAST(disposed_count AS DOUBLE) END) AS naive,
  CASE WHEN (sum(CASE WHEN timely_count IS NOT NULL AND disposed_count IS NOT NULL THEN disposed_count END)) <> 0 THEN CAST(sum(CASE WHEN timely_count IS NOT NULL AND disposed_count IS NOT NULL THEN timely_count END) AS DOUBLE) / CAST(sum(CASE WHEN timely_count IS NOT NULL AND disposed_count IS NOT NULL THEN disposed_count END) AS DOUBLE) END AS weighted
FROM processing_reports WHERE processing_type = 'Applications' GROUP BY ALL
UNION ALL
SELECT agency_code, report_month, 'payment_per_case',
  avg(CASE WHEN case_count > 0 AND total_snap_payments IS NOT NULL THEN CAST(total_snap_payments AS DOUBLE)/CAST(case_count AS DOUBLE) END),
  CASE WHEN (sum(CASE WHEN total_snap_payments IS NOT NULL AND case_count IS NOT NULL THEN case_count END)) <> 0 THEN CAST(sum(CASE WHEN total_snap_payments IS NOT NULL AND case_count IS NOT NULL THEN total_snap_payments END) AS DOUBLE) / CAST(sum(CASE WHEN total_snap_payments IS NOT NULL AND case_count IS NOT NULL THEN case_count END) AS DOUBLE) END
FROM caseload_reports GROUP BY ALL
