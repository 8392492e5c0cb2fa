WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
v AS (
  SELECT a.* FROM (SELECT DISTINCT * FROM assignment_versions) a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
),
t AS (
  SELECT e.person_id, e.element_entry_id, e.screen_entry_value AS target_rate,
         e.effective_start_date AS start_date, e.entry_end_date AS end_date
  FROM (SELECT DISTINCT * FROM element_entries) e
  WHERE e.element_name = 'Bonus Target' AND e.input_name = 'Target Rate'
    AND e.effective_start_date BETWEEN e.value_start_date AND e.value_end_date
    AND e.effective_start_date BETWEEN e.entry_start_date AND e.entry_end_date
    AND e.person_id IN (SELECT person_id FROM persons)
)
SELECT v.assignment_id, v.person_id, v.effective_start_date, t.element_entry_id, t.target_rate
FROM v LEFT JOIN t ON t.person_id = v.person_id
  AND t.start_date <= v.effective_start_date AND v.effective_start_date <= t.end_date
