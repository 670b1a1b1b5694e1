WITH e AS (SELECT c.*, k.key IS NOT NULL AS hit FROM caseload_reports c LEFT JOIN
  (SELECT DISTINCT agency_code, upper(county_name) AS key FROM county_crosswalk) k
  ON k.agency_code = c.agency_code AND k.key = upper(regexp_replace(c.county_name, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), r AS (SELECT *, list_sort(list_filter([
  CASE WHEN county_name IS NULL THEN 'County Name Required' END, CASE WHEN NOT coalesce(regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'report_month Required' END, CASE WHEN (case_count IS NULL OR eligible_individual_count IS NULL OR total_snap_payments IS NULL) THEN 'Required Numeric Fields' END, CASE WHEN (coalesce(case_count < 0,false) OR coalesce(eligible_individual_count < 0,false) OR coalesce(total_snap_payments < 0,false)) THEN 'Non-negative Numeric Values' END, CASE WHEN NOT hit THEN 'Valid Reporting Entity' END], lambda x: x IS NOT NULL)) AS reasons FROM e)
SELECT agency_code, county_name, case_count, eligible_individual_count, total_snap_payments, report_month, source_file, reasons
FROM r WHERE len(reasons) > 0
