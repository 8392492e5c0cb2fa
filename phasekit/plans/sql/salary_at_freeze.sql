WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
)
SELECT s.salary_id, s.person_id, s.assignment_id, s.date_from, s.date_to, s.salary_amount, s.currency_code
FROM (SELECT DISTINCT * FROM salary_history) s, plan
WHERE s.assignment_type = 'E' AND s.date_from <= plan.fz AND plan.fz <= COALESCE(s.date_to, DATE '4712-12-31')
