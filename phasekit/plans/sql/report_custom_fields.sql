WITH el AS (
  SELECT * FROM flex_segments WHERE flexfield_type = 'DFF' AND usage_type = 'D' AND table_type = 'BASE'
),
e AS (SELECT * FROM el WHERE context_enabled_flag = 'Y'),
w AS (
  SELECT * FROM e
  WHERE segment_code IS NOT NULL AND enabled_flag = 'Y' AND (read_only_flag IS NULL OR read_only_flag <> 'Y')
),
empty AS (
  SELECT application_id, flexfield_code, context_code, min(flexfield_name) AS flexfield_name,
         min(table_name) AS table_name
  FROM e
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.application_id = e.application_id
                    AND w.flexfield_code = e.flexfield_code AND w.context_code = e.context_code)
  GROUP BY application_id, flexfield_code, context_code
)
SELECT 'CONTEXT' AS branch, application_id, flexfield_code, flexfield_name, table_name, context_code,
       segment_code, segment_identifier, column_name, value_set_code, value_data_type, required_flag,
       last_updated_by, last_update_date
FROM w
UNION ALL
SELECT 'CONTEXT', application_id, flexfield_code, flexfield_name, table_name, context_code,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM empty
UNION ALL
SELECT 'GLOBAL', application_id, flexfield_code, flexfield_name, table_name, context_code,
       segment_code, segment_identifier, column_name, value_set_code, value_data_type, required_flag,
       last_updated_by, last_update_date
FROM el
WHERE context_code = 'Global Data Elements' AND segment_code IS NOT NULL AND enabled_flag = 'Y'
  AND (read_only_flag IS NULL OR read_only_flag <> 'Y') AND value_set_code IS NOT NULL
ORDER BY flexfield_code, context_code
