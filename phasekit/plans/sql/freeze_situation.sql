WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
sections AS (
  SELECT lookup_code, meaning FROM code_labels WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F'
),
items AS (
  SELECT i.*, tp.person_id, s.meaning AS section_label
  FROM profile_items i
  JOIN talent_profiles tp ON tp.profile_id = i.profile_id
  LEFT JOIN sections s ON s.lookup_code = CAST(i.section_id AS VARCHAR)
  WHERE EXISTS (SELECT 1 FROM code_labels c WHERE c.lookup_type = 'CONTENT_TYPE' AND c.language = 'F'
                AND c.lookup_code = CAST(i.content_type_id AS VARCHAR))
),
slots AS (
  SELECT person_id, attribute1 AS situation, attribute_date1 AS situation_date FROM items
  WHERE section_label IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités')
  UNION
  SELECT person_id, attribute2, attribute_date2 FROM items
  WHERE section_label IN ('Cercle dirigeants Groupe', 'Personnel identifié')
),
h AS (
  SELECT DISTINCT person_id, situation, situation_date FROM slots, plan
  WHERE situation IS NOT NULL AND situation_date IS NOT NULL AND situation_date <= plan.fz
)
SELECT DISTINCT person_id, situation AS freeze_situation, situation_date
FROM h
WHERE situation_date = (SELECT max(h2.situation_date) FROM h h2 WHERE h2.person_id = h.person_id)
