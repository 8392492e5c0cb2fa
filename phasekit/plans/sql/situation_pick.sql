WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
sections AS (
  SELECT lookup_code FROM code_labels
  WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F'
    AND meaning IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités', 'Personnel identifié')
),
i AS (
  SELECT DISTINCT * FROM profile_items
  WHERE CAST(section_id AS VARCHAR) IN (SELECT lookup_code FROM sections)
)
SELECT i.profile_item_id, tp.person_id,
       CASE WHEN i.attribute_date2 <= plan.fz THEN i.attribute2
            WHEN i.attribute_date1 <= plan.fz AND i.attribute_date2 IS NULL THEN i.attribute1 END AS situation,
       CASE WHEN i.attribute_date2 <= plan.fz THEN i.attribute_date2
            WHEN i.attribute_date1 <= plan.fz AND i.attribute_date2 IS NULL THEN i.attribute_date1 END AS situation_date
FROM i JOIN talent_profiles tp ON tp.profile_id = i.profile_id CROSS JOIN plan
