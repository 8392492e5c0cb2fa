WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
cand AS (
  SELECT a.* FROM assignment_versions a, plan
  WHERE a.assignment_status_type = 'ACTIVE' AND a.assignment_type = 'E'
    AND a.business_unit_id IS NOT NULL AND a.effective_start_date <= plan.fz
),
cur AS (
  SELECT DISTINCT person_id, business_unit_id, assignment_id, effective_start_date FROM cand c
  WHERE effective_start_date = (SELECT max(c2.effective_start_date) FROM cand c2
                                WHERE c2.person_id = c.person_id AND c2.business_unit_id = c.business_unit_id)
),
v AS (
  SELECT DISTINCT * FROM assignment_versions WHERE assignment_status_type = 'ACTIVE' AND assignment_type = 'E'
),
names AS (
  SELECT DISTINCT person_id, person_number, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name
  FROM persons, plan
  WHERE name_type = 'GLOBAL' AND effective_start_date <= plan.fz
    AND plan.fz <= COALESCE(effective_end_date, DATE '4712-12-31')
),
sal AS (
  SELECT DISTINCT s.* FROM salary_history s, plan
  WHERE s.assignment_type = 'E' AND s.date_from <= plan.fz AND plan.fz <= COALESCE(s.date_to, DATE '4712-12-31')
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
),
fs AS (
  SELECT DISTINCT person_id, situation AS freeze_situation FROM h
  WHERE situation_date = (SELECT max(h2.situation_date) FROM h h2 WHERE h2.person_id = h.person_id)
)
SELECT cur.person_id, cur.business_unit_id, cur.assignment_id, n.first_name, n.last_name,
       d.name AS department_name, b.name AS bu_name, v.fte, l.meaning AS contract_label,
       s.salary_amount, s.currency_code, fs.freeze_situation
FROM cur
JOIN v ON v.person_id = cur.person_id AND v.business_unit_id = cur.business_unit_id
  AND v.assignment_id = cur.assignment_id AND v.effective_start_date = cur.effective_start_date
CROSS JOIN plan
LEFT JOIN names n ON n.person_id = cur.person_id
LEFT JOIN organizations d ON d.org_type = 'DEPARTMENT' AND d.org_id = v.organization_id
  AND d.effective_start_date <= plan.fz AND plan.fz <= COALESCE(d.effective_end_date, DATE '4712-12-31')
LEFT JOIN organizations b ON b.org_type = 'BU' AND b.org_id = cur.business_unit_id
  AND b.effective_start_date <= plan.fz AND plan.fz <= COALESCE(b.effective_end_date, DATE '4712-12-31')
LEFT JOIN code_labels l ON l.lookup_type = 'CONTRACT_TYPE' AND l.language = 'F' AND l.lookup_code = v.contract_type
LEFT JOIN sal s ON s.person_id = cur.person_id AND s.assignment_id = cur.assignment_id
LEFT JOIN fs ON fs.person_id = cur.person_id
