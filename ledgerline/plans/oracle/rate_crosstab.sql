WITH gov AS (SELECT *, region AS region_code, CAST(CAST(substr(reporting_month,1,4) AS INT)*100 + CAST(substr(reporting_month,6,2) AS INT) AS INT) AS month_key FROM processing_reports
  WHERE region IN ('01','02/09','03','04','05','06','07','08','10','11') AND coalesce(regexp_full_match(reporting_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)), r AS (SELECT *, substr(reporting_month,1,4) || '-' || CAST((CAST(substr(reporting_month,6,2) AS INT)+2)//3 AS VARCHAR) AS q FROM gov)
SELECT processing_type,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2022-1')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2022-1') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2022-1') AS DOUBLE) END AS q2022_1,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2022-2')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2022-2') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2022-2') AS DOUBLE) END AS q2022_2,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2022-3')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2022-3') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2022-3') AS DOUBLE) END AS q2022_3,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2022-4')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2022-4') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2022-4') AS DOUBLE) END AS q2022_4,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2023-1')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2023-1') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2023-1') AS DOUBLE) END AS q2023_1,
  CASE WHEN (sum(disposed_count) FILTER (WHERE q = '2023-2')) <> 0 THEN CAST(sum(timely_count) FILTER (WHERE q = '2023-2') AS DOUBLE) / CAST(sum(disposed_count) FILTER (WHERE q = '2023-2') AS DOUBLE) END AS q2023_2
FROM r GROUP BY processing_type
