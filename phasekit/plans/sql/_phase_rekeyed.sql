-- Shared part of the phasing statements: each closed phase re-keyed to the
-- current assignment, with its latest currency, after a CTE named closed.
-- Each person's current assignment per unit at the freeze date, ties kept.
candidates AS (
  SELECT DISTINCT a.person_id, a.business_unit_id, a.assignment_id, a.assignment_number, a.effective_start_date
  FROM av a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE' AND a.business_unit_id IS NOT NULL
    AND a.effective_start_date <= plan.fz
    AND (a.person_id, a.assignment_id) IN (SELECT person_id, assignment_id FROM cohort)
),
current_assignment AS (
  SELECT c.person_id AS c_person_id, c.business_unit_id AS c_bu_id, c.assignment_id AS c_assignment_id,
         c.assignment_number, c.effective_start_date AS c_start
  FROM candidates c
  WHERE c.effective_start_date = (SELECT max(c2.effective_start_date) FROM candidates c2
                                  WHERE c2.person_id = c.person_id AND c2.business_unit_id = c.business_unit_id)
),
latest_salaries AS (
  SELECT DISTINCT person_id, assignment_id, date_from, currency_code FROM sal_all WHERE date_from IS NOT NULL
),
last_currency AS (
  SELECT DISTINCT l.person_id AS l_person_id, l.assignment_id AS l_assignment_id,
         l.currency_code AS last_currency_for_assignment
  FROM latest_salaries l
  WHERE l.date_from = (SELECT max(l2.date_from) FROM latest_salaries l2
                       WHERE l2.person_id = l.person_id AND l2.assignment_id = l.assignment_id)
),
rekeyed AS (
  SELECT c.*, ca.c_assignment_id, ca.assignment_number, ca.c_start, lc.last_currency_for_assignment
  FROM closed c
  JOIN current_assignment ca ON ca.c_person_id = c.person_id AND ca.c_bu_id = c.bu_id
  LEFT JOIN last_currency lc ON lc.l_person_id = ca.c_person_id AND lc.l_assignment_id = ca.c_assignment_id
)
