WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
rows AS (
  SELECT DISTINCT s.salary_id, s.person_id, s.assignment_id, a.business_unit_id, a.contract_type, s.currency_code, s.salary_amount
  FROM assignment_versions a, plan, ({salary_at_freeze}) AS s
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE' AND s.salary_amount > 0
    AND fz BETWEEN a.effective_start_date AND COALESCE(a.effective_end_date, DATE '4712-12-31')
    AND s.person_id = a.person_id AND s.assignment_id = a.assignment_id
),
ranked AS (
  SELECT *, count(*) OVER peers AS peers, median(CAST(salary_amount AS DOUBLE)) OVER peers AS median_salary,
         rank() OVER (PARTITION BY business_unit_id, contract_type, currency_code ORDER BY salary_amount) - 1 AS lower
  FROM rows WINDOW peers AS (PARTITION BY business_unit_id, contract_type, currency_code)
)
SELECT salary_id, person_id, assignment_id, business_unit_id, contract_type, currency_code, salary_amount, peers,
       median_salary, CAST(salary_amount AS DOUBLE) / median_salary AS pay_ratio, lower / peers AS paid_less
FROM ranked
