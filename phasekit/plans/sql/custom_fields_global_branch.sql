SELECT application_id, flexfield_code, context_code, segment_code, column_name, value_set_code,
       value_data_type, required_flag
FROM flex_segments
WHERE flexfield_type = 'DFF' AND usage_type = 'D' AND table_type = 'BASE'
  AND context_code = 'Global Data Elements' AND segment_code IS NOT NULL AND enabled_flag = 'Y'
  AND (read_only_flag IS NULL OR read_only_flag <> 'Y') AND value_set_code IS NOT NULL
