SELECT file_id, path, CAST(list_first_hit AS INT) AS month FROM (
  SELECT file_id, path, (list_filter(list_transform(string_split(lower(regexp_extract(path, '[^/]*$', 0)), '-'),
     lambda t: CASE WHEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], t) > 0 THEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], t) WHEN list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], t) > 0 THEN list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], t) END),
     lambda v: v IS NOT NULL))[1] AS list_first_hit FROM landing_files)
