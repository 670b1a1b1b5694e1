WITH matched AS (
  SELECT c.*, x.county_fips, x.county_name AS cw_county_name, x.region_code, c.report_month AS reporting_month,
         CAST(CAST(substr(c.report_month,1,4) AS INT)*100 + CAST(substr(c.report_month,6,2) AS INT) AS INT) AS month_key
  FROM caseload_reports c JOIN county_crosswalk x
    ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
  WHERE coalesce(regexp_full_match(c.report_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), l AS (
  SELECT agency_code, reporting_month, 'under_5' AS band, CAST(sum(eligible_under_5_count) AS BIGINT) AS individuals FROM matched GROUP BY ALL
  UNION ALL SELECT agency_code, reporting_month, '5_17' AS band, CAST(sum(eligible_5_17_count) AS BIGINT) AS individuals FROM matched GROUP BY ALL
  UNION ALL SELECT agency_code, reporting_month, '18_59' AS band, CAST(sum(eligible_18_59_count) AS BIGINT) AS individuals FROM matched GROUP BY ALL
  UNION ALL SELECT agency_code, reporting_month, '60_64' AS band, CAST(sum(eligible_60_64_count) AS BIGINT) AS individuals FROM matched GROUP BY ALL
  UNION ALL SELECT agency_code, reporting_month, '65_plus' AS band, CAST(sum(eligible_65_plus_count) AS BIGINT) AS individuals FROM matched GROUP BY ALL)
SELECT agency_code, reporting_month, band, individuals,
  CASE WHEN (sum(individuals) OVER (PARTITION BY agency_code, reporting_month)) <> 0 THEN CAST(individuals AS DOUBLE) / CAST(sum(individuals) OVER (PARTITION BY agency_code, reporting_month) AS DOUBLE) END AS share FROM l
