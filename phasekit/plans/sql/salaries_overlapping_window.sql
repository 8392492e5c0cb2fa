WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
v AS (
  SELECT a.* FROM (SELECT DISTINCT * FROM assignment_versions) a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
),
s AS (
  SELECT s.* FROM (SELECT DISTINCT * FROM salary_history) s, plan
  WHERE s.date_from <= plan.pe AND COALESCE(s.date_to, DATE '4712-12-31') >= plan.ps
)
SELECT v.assignment_id, v.person_id, v.effective_start_date, v.effective_end_date,
       s.salary_id, s.date_from, s.date_to, s.salary_amount, s.currency_code
FROM v LEFT JOIN s ON s.person_id = v.person_id AND s.assignment_id = v.assignment_id
