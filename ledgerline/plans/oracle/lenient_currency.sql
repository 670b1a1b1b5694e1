WITH ec AS (SELECT DISTINCT * FROM eligibility_cells), dr AS (SELECT * FROM ec WHERE sheet_idx = 0 AND row_idx >= 2), raw AS (SELECT DISTINCT cells[u.i] AS raw FROM dr, unnest([9]) u(i) WHERE cells[u.i] IS NOT NULL)
SELECT raw, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(raw, '[$,]', '', 'g'), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(TRY_CAST(regexp_replace(regexp_replace(raw, '[$,]', '', 'g'), '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DOUBLE) END AS value FROM raw
