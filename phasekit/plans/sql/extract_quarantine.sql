WITH broken AS (
  SELECT 'assignment_versions' AS table_name, unnest(['PERSON', 'UNIT', 'INTERVAL']) AS rule, unnest([
    person_id NOT IN (SELECT person_id FROM persons),
    business_unit_id IS NULL OR business_unit_id NOT IN (SELECT org_id FROM organizations WHERE org_type = 'BU'),
    effective_end_date < effective_start_date]) AS failed
  FROM assignment_versions
  UNION ALL
  SELECT 'salary_history', unnest(['ASSIGNMENT', 'CURRENCY', 'INTERVAL']), unnest([
    (person_id, assignment_id) NOT IN (SELECT (person_id, assignment_id) FROM assignment_versions),
    currency_code <> '' AND currency_code NOT IN (SELECT from_currency FROM currency_rates), date_to < date_from])
  FROM salary_history
  UNION ALL
  SELECT 'element_entries', unnest(['ASSIGNMENT', 'RATE']), unnest([
    (person_id, assignment_id) NOT IN (SELECT (person_id, assignment_id) FROM assignment_versions),
    element_name = 'Bonus Target' AND input_name = 'Target Rate' AND screen_entry_value <> ''
      AND NOT regexp_full_match(trim(screen_entry_value), '[0-9]+([.][0-9]+)?')])
  FROM element_entries
  UNION ALL
  SELECT 'profile_items', unnest(['PROFILE', 'TIER']), unnest([
    profile_id NOT IN (SELECT profile_id FROM talent_profiles),
    CAST(section_id AS VARCHAR) IN (SELECT lookup_code FROM code_labels WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F'
        AND meaning IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités', 'Personnel identifié'))
      AND (COALESCE(attribute1 <> '' AND attribute1 NOT IN (SELECT lookup_code FROM code_labels WHERE lookup_type = 'TIER'), false)
        OR COALESCE(attribute2 <> '' AND attribute2 NOT IN (SELECT lookup_code FROM code_labels WHERE lookup_type = 'TIER'), false))])
  FROM profile_items
)
SELECT table_name, rule, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows FROM broken GROUP BY 1, 2
