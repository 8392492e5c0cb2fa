WITH e AS (
  SELECT * FROM flex_segments
  WHERE flexfield_type = 'DFF' AND usage_type = 'D' AND table_type = 'BASE' AND context_enabled_flag = 'Y'
),
w AS (
  SELECT * FROM e
  WHERE segment_code IS NOT NULL AND enabled_flag = 'Y' AND (read_only_flag IS NULL OR read_only_flag <> 'Y')
)
SELECT application_id, flexfield_code, context_code, segment_code, column_name, value_set_code,
       value_data_type, required_flag
FROM w
UNION ALL
SELECT DISTINCT e.application_id, e.flexfield_code, e.context_code, NULL, NULL, NULL, NULL, NULL
FROM e
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.application_id = e.application_id
                  AND w.flexfield_code = e.flexfield_code AND w.context_code = e.context_code)
