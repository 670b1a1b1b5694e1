SELECT agency_code, count(*) FILTER (WHERE processing_type IS DISTINCT FROM 'Applications') AS non_applications,
  CAST(0 AS BIGINT) AS with_benchmark FROM processing_reports WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) GROUP BY 1
