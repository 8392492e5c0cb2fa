-- Shared part of the phasing statements: the timeline up to each first-of-
-- state row's neighbours, as a WITH list that follows a CTE named settings
-- whose target_join is 'overlap' (every plan-window target of the person) or
-- 'at_start' (the targets in force on the row's start).
plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz,
         make_date(year(start_date), 1, 1) AS boy,
         CAST(date_trunc('quarter', start_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS q1e,
         CAST(date_trunc('quarter', start_date) + INTERVAL 9 MONTH - INTERVAL 1 DAY AS DATE) AS q3e,
         CAST(date_trunc('quarter', start_date) + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS eoy,
         DATE '4712-12-31' AS open_end
  FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
-- Clean tables: empty text as NULL, open ends closed, re-sent copies once.
av AS (
  SELECT DISTINCT assignment_id, person_id, NULLIF(assignment_number, '') AS assignment_number,
         NULLIF(assignment_type, '') AS assignment_type,
         NULLIF(assignment_status_type, '') AS assignment_status_type,
         business_unit_id, organization_id, NULLIF(contract_type, '') AS contract_type, fte,
         NULLIF(reason_code, '') AS reason_code, period_of_service_id, actual_termination_date,
         effective_start_date, COALESCE(effective_end_date, DATE '4712-12-31') AS effective_end_date,
         last_update_date
  FROM assignment_versions
),
sal_all AS (
  SELECT DISTINCT salary_id, person_id, assignment_id, NULLIF(assignment_type, '') AS assignment_type,
         date_from, COALESCE(date_to, DATE '4712-12-31') AS date_to, salary_amount,
         NULLIF(currency_code, '') AS currency_code, NULLIF(salary_reason_code, '') AS salary_reason_code,
         last_update_date
  FROM salary_history
),
pers AS (
  SELECT DISTINCT person_id, NULLIF(person_number, '') AS person_number, NULLIF(name_type, '') AS name_type,
         NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
         effective_start_date, COALESCE(effective_end_date, DATE '4712-12-31') AS effective_end_date
  FROM persons
),
orgs AS (
  SELECT org_id, NULLIF(org_type, '') AS org_type, NULLIF(name, '') AS name,
         effective_start_date, effective_end_date
  FROM organizations
),
contract_labels AS (
  SELECT NULLIF(lookup_code, '') AS contract_code, NULLIF(meaning, '') AS contract_label
  FROM code_labels WHERE lookup_type = 'CONTRACT_TYPE' AND language = 'F'
),
rates AS (
  SELECT NULLIF(from_currency, '') AS rate_from, NULLIF(to_currency, '') AS rate_to,
         conversion_date AS rate_day, conversion_rate AS rate
  FROM currency_rates WHERE conversion_type = 'Corporate'
),
-- Dated tiers up to the freeze date, the latest flagged.
items AS (
  SELECT DISTINCT profile_item_id, profile_id, content_type_id, section_id,
         NULLIF(attribute1, '') AS attribute1, NULLIF(attribute2, '') AS attribute2,
         attribute_date1, attribute_date2
  FROM profile_items
),
eligible AS (
  SELECT i.*, s.meaning AS section_label
  FROM items i
  LEFT JOIN (SELECT lookup_code, meaning FROM code_labels
             WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F') s
    ON s.lookup_code = CAST(i.section_id AS VARCHAR)
  WHERE EXISTS (SELECT 1 FROM code_labels c WHERE c.lookup_type = 'CONTENT_TYPE' AND c.language = 'F'
                AND c.lookup_code = CAST(i.content_type_id AS VARCHAR))
),
slots AS (
  SELECT profile_id, attribute1 AS situation, attribute_date1 AS situation_date FROM eligible
  WHERE section_label IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités')
  UNION ALL
  SELECT profile_id, attribute2, attribute_date2 FROM eligible
  WHERE section_label IN ('Cercle dirigeants Groupe', 'Personnel identifié')
),
dated AS (
  SELECT DISTINCT tp.person_id, s.situation, s.situation_date
  FROM slots s JOIN talent_profiles tp ON tp.profile_id = s.profile_id, plan
  WHERE s.situation IS NOT NULL AND s.situation_date IS NOT NULL AND s.situation_date <= plan.fz
),
history AS (
  SELECT person_id, situation, situation_date,
         situation_date = max(situation_date) OVER (PARTITION BY person_id) AS is_latest
  FROM dated
),
freeze_tiers AS (
  SELECT DISTINCT person_id AS f_person_id, situation AS freeze_situation FROM history WHERE is_latest
),
-- Everyone: pairs of people with a person number.
cohort AS (
  SELECT DISTINCT person_id, assignment_id FROM av
  WHERE person_id IN (SELECT person_id FROM pers WHERE person_number LIKE '%')
),
targets AS (
  SELECT e.person_id, e.assignment_id, NULLIF(e.screen_entry_value, '') AS target_rate,
         e.effective_start_date AS start_date, e.entry_end_date AS end_date
  FROM element_entries e, plan
  WHERE e.element_name = 'Bonus Target' AND e.input_name = 'Target Rate'
    AND e.effective_start_date BETWEEN e.value_start_date AND e.value_end_date
    AND e.effective_start_date BETWEEN e.entry_start_date AND e.entry_end_date
    AND e.person_id IN (SELECT person_id FROM persons)
    AND e.effective_start_date <= plan.pe AND COALESCE(e.entry_end_date, DATE '4712-12-31') >= plan.ps
),
versions AS (
  SELECT a.* FROM av a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe AND a.effective_end_date >= plan.ps
    AND (a.person_id, a.assignment_id) IN (SELECT person_id, assignment_id FROM cohort)
),
salaries AS (
  SELECT s.* FROM sal_all s, plan
  WHERE s.assignment_type <> 'O' AND s.date_from <= plan.pe AND s.date_to >= plan.ps
),
-- One anchor row per change: an assignment version, a tier, a salary or a
-- target version, with the assignment version valid on its start.
events AS (
  SELECT 'situation' AS src, h.person_id, h.situation_date AS t, DATE '4712-12-31' AS t_end,
         h.situation AS own_situation, NULL::DECIMAL(18, 2) AS own_amount, NULL::VARCHAR AS own_currency,
         NULL::VARCHAR AS own_target
  FROM history h, plan WHERE h.situation_date <= plan.pe
  UNION ALL
  SELECT 'salary', person_id, date_from, date_to, NULL, salary_amount, currency_code, NULL FROM salaries
  UNION ALL
  SELECT 'target', person_id, start_date, end_date, NULL, NULL, NULL, target_rate FROM targets
),
anchors AS (
  SELECT 'assignment' AS src, person_id, assignment_id, business_unit_id, organization_id, contract_type,
         fte, reason_code, actual_termination_date, effective_start_date AS t, effective_end_date AS t_end,
         NULL::VARCHAR AS own_situation, NULL::DECIMAL(18, 2) AS own_amount, NULL::VARCHAR AS own_currency,
         NULL::VARCHAR AS own_target
  FROM versions
  UNION ALL
  SELECT e.src, e.person_id, v.assignment_id, v.business_unit_id, v.organization_id, v.contract_type,
         v.fte, v.reason_code, v.actual_termination_date, e.t, e.t_end,
         e.own_situation, e.own_amount, e.own_currency, e.own_target
  FROM events e JOIN versions v
    ON v.person_id = e.person_id AND v.effective_start_date <= e.t AND e.t <= v.effective_end_date
),
tier_firsts AS (
  SELECT person_id AS h_person_id, situation AS h_situation, min(situation_date) AS h_first
  FROM history GROUP BY 1, 2
),
plan_targets AS (
  SELECT DISTINCT person_id AS g_person_id, target_rate AS g_target, start_date AS g_start, end_date AS g_end
  FROM targets
),
people AS (
  SELECT DISTINCT p.person_id AS p_person_id, p.person_number FROM pers p, plan
  WHERE p.effective_start_date <= plan.fz AND plan.fz <= p.effective_end_date
),
names AS (
  SELECT person_id AS n_person_id, first_name, last_name,
         effective_start_date AS n_start, effective_end_date AS n_end
  FROM pers WHERE name_type = 'GLOBAL'
),
changes AS (
  SELECT a.src, pp.person_number, a.person_id, a.assignment_id, n.last_name, n.first_name,
         a.t AS effective_start_date, a.t_end AS effective_end_date,
         b.name AS bu_name, a.business_unit_id AS bu_id, a.fte, d.name AS department_name,
         cl.contract_label AS contract,
         CASE WHEN a.src = 'situation' THEN a.own_situation ELSE tf.h_situation END AS situation,
         f.freeze_situation, a.reason_code,
         CASE WHEN a.src = 'target' THEN a.own_target ELSE g.g_target END AS target_rate,
         CASE WHEN a.src = 'salary' THEN a.own_amount ELSE s.salary_amount END AS salary_amount,
         CASE WHEN a.src = 'salary' THEN a.own_currency ELSE s.currency_code END AS currency,
         a.actual_termination_date
  FROM anchors a
  LEFT JOIN salaries s
    ON s.person_id = a.person_id AND s.assignment_id = a.assignment_id
   AND ((a.src <> 'salary' AND a.src <> 'target' AND s.date_from <= a.t AND a.t <= s.date_to)
        OR a.src = 'target')
  JOIN people pp ON pp.p_person_id = a.person_id
  LEFT JOIN names n ON n.n_person_id = a.person_id AND n.n_start <= a.t AND a.t <= n.n_end
  LEFT JOIN tier_firsts tf ON tf.h_person_id = a.person_id AND tf.h_first <= a.t AND a.src <> 'situation'
  LEFT JOIN plan_targets g ON g.g_person_id = a.person_id AND a.src <> 'target'
   AND ((SELECT target_join FROM settings) = 'overlap'
        OR (g.g_start <= a.t AND a.t <= COALESCE(g.g_end, DATE '4712-12-31')))
  LEFT JOIN freeze_tiers f ON f.f_person_id = a.person_id
  LEFT JOIN orgs d ON d.org_type = 'DEPARTMENT' AND d.org_id = a.organization_id
   AND d.effective_start_date <= a.t AND a.t <= COALESCE(d.effective_end_date, DATE '4712-12-31')
  LEFT JOIN orgs b ON b.org_type = 'BU' AND b.org_id = a.business_unit_id
   AND b.effective_start_date <= a.t AND a.t <= COALESCE(b.effective_end_date, DATE '4712-12-31')
  LEFT JOIN contract_labels cl ON cl.contract_code = a.contract_type
  WHERE a.src = 'assignment' OR n.n_start IS NOT NULL
),
merged AS (
  SELECT DISTINCT c.person_number, c.person_id, c.assignment_id, c.last_name, c.first_name,
         c.effective_start_date, c.effective_end_date, c.bu_name, c.bu_id, c.fte, c.department_name,
         c.contract, c.situation, c.freeze_situation, c.reason_code, c.target_rate, c.salary_amount,
         c.currency, c.actual_termination_date
  FROM changes c, plan
  WHERE (c.actual_termination_date IS NULL OR c.actual_termination_date + 1 <> c.effective_start_date)
    AND c.effective_end_date >= plan.ps
),
context AS (
  SELECT m.*,
         lag(effective_end_date) OVER by_person AS prev_end_date,
         lead(effective_start_date) OVER by_person AS next_start_date,
         lead(reason_code) OVER by_person AS next_reason_code,
         last_value(effective_end_date) OVER (
           PARTITION BY person_id, bu_name, fte, contract, department_name, salary_amount, situation, target_rate
           ORDER BY effective_start_date ASC NULLS FIRST, effective_end_date DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_end_of_state,
         last_value(effective_end_date) OVER (
           PARTITION BY person_id, assignment_id
           ORDER BY effective_start_date ASC NULLS FIRST, effective_end_date DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_end_of_assignment
  FROM merged m
  WINDOW by_person AS (
    PARTITION BY person_id
    ORDER BY effective_start_date ASC NULLS LAST, effective_end_date ASC NULLS LAST,
             person_number ASC NULLS LAST, assignment_id ASC NULLS LAST, last_name ASC NULLS LAST,
             first_name ASC NULLS LAST, bu_name ASC NULLS LAST, bu_id ASC NULLS LAST, fte ASC NULLS LAST,
             department_name ASC NULLS LAST, contract ASC NULLS LAST, situation ASC NULLS LAST,
             freeze_situation ASC NULLS LAST, reason_code ASC NULLS LAST, target_rate ASC NULLS LAST,
             salary_amount ASC NULLS LAST, currency ASC NULLS LAST, actual_termination_date ASC NULLS LAST)
),
corrected AS (
  SELECT x.* EXCLUDE (actual_termination_date),
         CASE
           WHEN x.effective_start_date < p.ps THEN p.ps
           WHEN x.effective_start_date > p.pe THEN p.open_end
           WHEN x.freeze_situation IS NULL AND x.reason_code = 'MIG' AND x.effective_start_date <= p.q1e
                AND x.prev_end_date IS NOT NULL THEN x.prev_end_date + 1
           WHEN x.freeze_situation IS NULL AND x.reason_code = 'MIG' AND x.effective_start_date <= p.q1e
             THEN p.boy
           ELSE x.effective_start_date
         END AS effective_start_date_corrected,
         CASE
           WHEN x.effective_end_date = p.open_end AND x.next_start_date IS NULL
                AND x.freeze_situation IS NOT NULL AND x.situation IS NOT NULL
                AND x.freeze_situation = x.situation THEN p.eoy
           WHEN x.effective_end_date = p.open_end AND x.next_start_date IS NOT NULL THEN x.next_start_date - 1
           WHEN x.effective_end_date > p.pe AND x.effective_end_date = p.open_end THEN p.eoy
           WHEN x.effective_end_date > p.pe THEN p.ps
           WHEN x.effective_end_date < p.ps THEN p.open_end
           WHEN x.freeze_situation IS NULL AND x.next_reason_code = 'MOG' AND x.effective_end_date > p.q3e + 1
             THEN p.eoy
           WHEN x.freeze_situation IS NOT NULL AND x.next_start_date - 1 = x.actual_termination_date
             THEN x.actual_termination_date
           WHEN x.effective_end_date > x.next_start_date THEN x.next_start_date - 1
           WHEN x.effective_end_date IS NULL THEN x.next_start_date - 1
           ELSE x.effective_end_date
         END AS effective_end_date_corrected,
         COALESCE(x.actual_termination_date, p.open_end) AS actual_termination_date
  FROM context x, plan p
),
firsts AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY person_id, bu_name, fte, contract, department_name, salary_amount, situation, target_rate
      ORDER BY effective_start_date_corrected ASC NULLS LAST, effective_end_date_corrected ASC NULLS LAST,
               effective_start_date ASC NULLS LAST, effective_end_date ASC NULLS LAST,
               person_number ASC NULLS LAST, assignment_id ASC NULLS LAST, last_name ASC NULLS LAST,
               first_name ASC NULLS LAST, bu_name ASC NULLS LAST, bu_id ASC NULLS LAST, fte ASC NULLS LAST,
               department_name ASC NULLS LAST, contract ASC NULLS LAST, situation ASC NULLS LAST,
               freeze_situation ASC NULLS LAST, reason_code ASC NULLS LAST, target_rate ASC NULLS LAST,
               salary_amount ASC NULLS LAST, currency ASC NULLS LAST, actual_termination_date ASC NULLS LAST
    ) AS first_of_state
    FROM corrected c, plan p
    WHERE c.effective_start_date_corrected < c.actual_termination_date
      AND c.effective_end_date_corrected >= p.ps
  ) WHERE first_of_state = 1
),
neighbours AS (
  SELECT f.*,
         lead(effective_start_date_corrected) OVER by_person AS next_start_c,
         lead(next_start_date) OVER by_person AS then_next
  FROM firsts f
  WINDOW by_person AS (
    PARTITION BY person_id
    ORDER BY effective_start_date_corrected ASC NULLS LAST, effective_end_date_corrected ASC NULLS LAST,
             effective_start_date ASC NULLS LAST, effective_end_date ASC NULLS LAST,
             person_number ASC NULLS LAST, assignment_id ASC NULLS LAST, last_name ASC NULLS LAST,
             first_name ASC NULLS LAST, bu_name ASC NULLS LAST, bu_id ASC NULLS LAST, fte ASC NULLS LAST,
             department_name ASC NULLS LAST, contract ASC NULLS LAST, situation ASC NULLS LAST,
             freeze_situation ASC NULLS LAST, reason_code ASC NULLS LAST, target_rate ASC NULLS LAST,
             salary_amount ASC NULLS LAST, currency ASC NULLS LAST, actual_termination_date ASC NULLS LAST)
)
