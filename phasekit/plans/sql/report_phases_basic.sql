WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz,
         make_date(year(start_date), 1, 1) AS year_start, make_date(year(start_date), 3, 31) AS q1_end,
         make_date(year(start_date), 9, 30) AS q3_end, make_date(year(start_date), 12, 31) AS year_end
  FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
-- Clean tables: empty text as NULL, open ends closed, re-sent copies once.
employee AS (
  SELECT DISTINCT assignment_id, person_id, NULLIF(assignment_number, '') AS assignment_number,
         NULLIF(assignment_type, '') AS assignment_type,
         NULLIF(assignment_status_type, '') AS assignment_status_type,
         business_unit_id, organization_id, NULLIF(contract_type, '') AS contract_type, fte,
         NULLIF(reason_code, '') AS reason_code, period_of_service_id, actual_termination_date,
         effective_start_date, COALESCE(effective_end_date, DATE '4712-12-31') AS effective_end_date,
         last_update_date
  FROM assignment_versions WHERE assignment_type = 'E'
),
salaries AS (
  SELECT DISTINCT salary_id, person_id, assignment_id AS s_assignment_id, NULLIF(assignment_type, ''),
         date_from AS s_from, COALESCE(date_to, DATE '4712-12-31') AS s_to, salary_amount,
         NULLIF(currency_code, ''), NULLIF(salary_reason_code, ''), last_update_date
  FROM salary_history
),
pers AS (
  SELECT DISTINCT person_id, NULLIF(person_number, '') AS person_number, NULLIF(name_type, '') AS name_type,
         NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
         effective_start_date, COALESCE(effective_end_date, DATE '4712-12-31') AS effective_end_date
  FROM persons
),
-- Names, departments and unit names as of the freeze date.
names AS (
  SELECT p.person_id AS n_person_id, p.person_number, p.first_name, p.last_name FROM pers p, plan
  WHERE p.name_type = 'GLOBAL' AND p.effective_start_date <= plan.fz AND plan.fz <= p.effective_end_date
),
depts AS (
  SELECT o.org_id AS dept_id, NULLIF(o.name, '') AS department_name FROM organizations o, plan
  WHERE o.org_type = 'DEPARTMENT' AND o.effective_start_date <= plan.fz
    AND plan.fz <= COALESCE(o.effective_end_date, DATE '4712-12-31')
),
units AS (
  SELECT o.org_id AS bu_org_id, NULLIF(o.name, '') AS bu_name FROM organizations o, plan
  WHERE o.org_type = 'BU' AND o.effective_start_date <= plan.fz
    AND plan.fz <= COALESCE(o.effective_end_date, DATE '4712-12-31')
),
-- One tier per profile item of the tier sections: slot 2 when dated by the
-- freeze date, else slot 1 when dated by it and slot 2 is undated.
items AS (
  SELECT DISTINCT profile_item_id, profile_id, content_type_id, section_id,
         NULLIF(attribute1, '') AS attribute1, NULLIF(attribute2, '') AS attribute2,
         attribute_date1, attribute_date2
  FROM profile_items
),
picks AS (
  SELECT i.profile_item_id, tp.person_id,
         CASE WHEN i.attribute_date2 <= plan.fz THEN i.attribute2
              WHEN i.attribute_date1 <= plan.fz AND i.attribute_date2 IS NULL THEN i.attribute1 END AS situation,
         CASE WHEN i.attribute_date2 <= plan.fz THEN i.attribute_date2
              WHEN i.attribute_date1 <= plan.fz AND i.attribute_date2 IS NULL THEN i.attribute_date1
         END AS situation_date
  FROM items i JOIN talent_profiles tp ON tp.profile_id = i.profile_id, plan
  WHERE CAST(i.section_id AS VARCHAR) IN (
    SELECT lookup_code FROM code_labels WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F'
      AND meaning IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités', 'Personnel identifié'))
),
tiers AS (
  SELECT DISTINCT person_id AS t_person_id, situation AS t_situation, situation_date AS t_date
  FROM picks WHERE situation_date IS NOT NULL
),
by_assignment AS (
  SELECT n.person_number, a.person_id, n.last_name, n.first_name, a.effective_start_date, a.effective_end_date,
         u.bu_name, a.fte, d.department_name, s.salary_amount, a.assignment_status_type, a.reason_code
  FROM employee a
  JOIN names n ON n.n_person_id = a.person_id
  JOIN depts d ON d.dept_id = a.organization_id
  LEFT JOIN units u ON u.bu_org_id = a.business_unit_id
  LEFT JOIN salaries s ON s.s_assignment_id = a.assignment_id
   AND s.s_from <= a.effective_start_date AND a.effective_start_date <= s.s_to
),
-- The latest tier dated on or before each version's start, ties kept.
tier_at AS (
  SELECT b.*, t.t_situation AS situation, t.t_date
  FROM by_assignment b
  LEFT JOIN tiers t ON t.t_person_id = b.person_id AND t.t_date <= b.effective_start_date
  QUALIFY t.t_date IS NULL OR t.t_date = max(t.t_date) OVER (
    PARTITION BY b.person_number, b.person_id, b.last_name, b.first_name, b.effective_start_date,
                 b.effective_end_date, b.bu_name, b.fte, b.department_name, b.salary_amount,
                 b.assignment_status_type, b.reason_code)
),
assignment_rows AS (
  SELECT person_number, person_id, last_name, first_name, effective_start_date, effective_end_date,
         bu_name, fte, department_name, salary_amount, reason_code, situation
  FROM tier_at
  QUALIFY effective_start_date = min(effective_start_date) OVER (
    PARTITION BY person_id, bu_name, fte, department_name, assignment_status_type)
),
tier_rows AS (
  SELECT n.person_number, t.t_person_id AS person_id, n.last_name, n.first_name,
         t.t_date AS effective_start_date, NULL::DATE AS effective_end_date, u.bu_name, v.fte,
         d.department_name, s.salary_amount, v.reason_code, t.t_situation AS situation
  FROM tiers t
  JOIN employee v ON v.person_id = t.t_person_id
   AND v.effective_start_date <= t.t_date AND t.t_date <= v.effective_end_date
  JOIN names n ON n.n_person_id = t.t_person_id
  JOIN depts d ON d.dept_id = v.organization_id
  LEFT JOIN units u ON u.bu_org_id = v.business_unit_id
  LEFT JOIN salaries s ON s.s_assignment_id = v.assignment_id
   AND s.s_from <= t.t_date AND t.t_date <= s.s_to
),
timeline AS (
  SELECT * FROM assignment_rows UNION SELECT * FROM tier_rows
),
-- Stitched over the whole history, then kept where they touch the plan.
stitched AS (
  SELECT * FROM (
    SELECT x.*,
           CASE WHEN x.effective_start_date < p.ps THEN p.ps ELSE x.effective_start_date END AS start_c,
           CASE WHEN x.effective_end_date IS NULL AND x.next_start IS NULL THEN p.pe
                WHEN x.effective_end_date IS NULL OR x.effective_end_date <> x.next_start + 1
                  THEN x.next_start - 1
                WHEN x.effective_end_date > p.pe THEN p.pe
                ELSE x.effective_end_date END AS end_c
    FROM (
      SELECT t.*, lead(effective_start_date) OVER (
        PARTITION BY person_id
        ORDER BY effective_start_date ASC NULLS LAST, effective_end_date ASC NULLS LAST, bu_name ASC NULLS LAST,
                 fte ASC NULLS LAST, department_name ASC NULLS LAST, salary_amount ASC NULLS LAST,
                 situation ASC NULLS LAST, reason_code ASC NULLS LAST, person_number ASC NULLS LAST,
                 last_name ASC NULLS LAST, first_name ASC NULLS LAST) AS next_start
      FROM timeline t
    ) x, plan p
  ) y, plan p2
  WHERE y.effective_start_date <= p2.pe AND y.end_c >= p2.ps
),
current_tiers AS (
  SELECT DISTINCT person_id AS c_person_id, situation AS current_situation FROM picks
  WHERE situation_date IS NOT NULL
  QUALIFY situation_date = max(situation_date) OVER (PARTITION BY person_id)
),
with_current AS (
  SELECT s.*, c.current_situation, c.current_situation IS NOT NULL AS has_tier
  FROM stitched s LEFT JOIN current_tiers c ON c.c_person_id = s.person_id
),
ranked AS (
  SELECT w.*,
         row_number() OVER (
           PARTITION BY person_id
           ORDER BY effective_start_date ASC NULLS LAST, effective_end_date ASC NULLS LAST,
                    bu_name ASC NULLS LAST, fte ASC NULLS LAST, department_name ASC NULLS LAST,
                    salary_amount ASC NULLS LAST, situation ASC NULLS LAST, reason_code ASC NULLS LAST,
                    person_number ASC NULLS LAST, last_name ASC NULLS LAST, first_name ASC NULLS LAST,
                    current_situation ASC NULLS LAST) = 1 AS is_first,
         row_number() OVER (
           PARTITION BY person_id
           ORDER BY effective_start_date DESC NULLS FIRST, effective_end_date DESC NULLS FIRST,
                    bu_name DESC NULLS FIRST, fte DESC NULLS FIRST, department_name DESC NULLS FIRST,
                    salary_amount DESC NULLS FIRST, situation DESC NULLS FIRST, reason_code DESC NULLS FIRST,
                    person_number DESC NULLS FIRST, last_name DESC NULLS FIRST, first_name DESC NULLS FIRST,
                    current_situation DESC NULLS FIRST) = 1 AS is_last
  FROM with_current w
),
graced AS (
  SELECT r.*,
         CASE WHEN NOT r.has_tier AND r.is_first AND r.reason_code = 'MIG'
                  AND r.effective_start_date BETWEEN p.year_start AND p.q1_end
              THEN p.year_start ELSE r.start_c END AS start_adjusted,
         CASE WHEN NOT r.has_tier AND r.is_last AND r.reason_code = 'MOG' AND r.end_c >= p.q3_end
              THEN p.year_end ELSE r.end_c END AS end_adjusted
  FROM ranked r, plan p
)
SELECT person_number, person_id, last_name, first_name, start_adjusted AS effective_start_date,
       end_adjusted AS effective_end_date, date_diff('day', start_adjusted, end_adjusted) + 1 AS presence_days,
       bu_name, fte, department_name, salary_amount, situation, current_situation
FROM graced
