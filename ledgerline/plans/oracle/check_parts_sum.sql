WITH r AS (SELECT *, coalesce(eligible_under_5_count,0)+coalesce(eligible_5_17_count,0)+coalesce(eligible_18_59_count,0)
  +coalesce(eligible_60_64_count,0)+coalesce(eligible_65_plus_count,0) AS band_sum FROM caseload_reports WHERE eligible_individual_count IS NOT NULL)
SELECT agency_code, county_name, report_month, eligible_individual_count, CAST(band_sum AS BIGINT) AS band_sum,
  CAST(band_sum - eligible_individual_count AS BIGINT) AS diff FROM r WHERE band_sum <> eligible_individual_count
