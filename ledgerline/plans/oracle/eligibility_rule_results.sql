WITH e AS (SELECT c.*, k.key IS NOT NULL AS hit FROM caseload_reports c LEFT JOIN
  (SELECT DISTINCT agency_code, upper(county_name) AS key FROM county_crosswalk) k
  ON k.agency_code = c.agency_code AND k.key = upper(regexp_replace(c.county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))
SELECT agency_code, 'County Name Required' AS rule, CASE WHEN count(*) FILTER (WHERE county_name IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE county_name IS NULL) AS failed_rows FROM e GROUP BY 1
UNION ALL SELECT agency_code, 'report_month Required' AS rule, CASE WHEN count(*) FILTER (WHERE NOT coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)) AS failed_rows FROM e GROUP BY 1
UNION ALL SELECT agency_code, 'Required Numeric Fields' AS rule, CASE WHEN count(*) FILTER (WHERE (case_count IS NULL OR eligible_individual_count IS NULL OR total_snap_payments IS NULL)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE (case_count IS NULL OR eligible_individual_count IS NULL OR total_snap_payments IS NULL)) AS failed_rows FROM e GROUP BY 1
UNION ALL SELECT agency_code, 'Non-negative Numeric Values' AS rule, CASE WHEN count(*) FILTER (WHERE (coalesce(case_count < 0,false) OR coalesce(eligible_individual_count < 0,false) OR coalesce(total_snap_payments < 0,false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE (coalesce(case_count < 0,false) OR coalesce(eligible_individual_count < 0,false) OR coalesce(total_snap_payments < 0,false))) AS failed_rows FROM e GROUP BY 1
UNION ALL SELECT agency_code, 'Valid Reporting Entity' AS rule, CASE WHEN count(*) FILTER (WHERE NOT hit) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) FILTER (WHERE NOT hit) AS failed_rows FROM e GROUP BY 1
