SELECT file_id, agency_code, dataset, path, regexp_extract(path, '[^/]*$', 0) AS file_name, modification_time FROM landing_files WHERE (regexp_matches(lower(regexp_extract(path, '[^/]*$', 0)), '\.xlsx?$') AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '~$'))
