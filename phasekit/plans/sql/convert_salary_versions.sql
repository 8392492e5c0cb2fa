WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
cand AS (
  SELECT a.* FROM assignment_versions a, plan
  WHERE a.assignment_status_type = 'ACTIVE' AND a.assignment_type = 'E'
    AND a.business_unit_id IS NOT NULL AND a.effective_start_date <= plan.fz
),
cur AS (
  SELECT DISTINCT person_id, business_unit_id, assignment_id, assignment_number, effective_start_date FROM cand c
  WHERE effective_start_date = (SELECT max(c2.effective_start_date) FROM cand c2
                                WHERE c2.person_id = c.person_id AND c2.business_unit_id = c.business_unit_id)
),
lastc AS (
  SELECT DISTINCT s.person_id, s.assignment_id, s.currency_code
  FROM salary_history s
  WHERE s.date_from = (SELECT max(s2.date_from) FROM salary_history s2
                       WHERE s2.person_id = s.person_id AND s2.assignment_id = s.assignment_id)
),
sal AS (
  SELECT s.* FROM (SELECT DISTINCT * FROM salary_history) s, plan
  WHERE s.date_from <= plan.pe AND COALESCE(s.date_to, DATE '4712-12-31') >= plan.ps
),
p AS (
  SELECT sal.salary_id, sal.person_id, sal.assignment_id, sal.date_from, sal.salary_amount, sal.currency_code,
         lastc.currency_code AS target_currency, cur.effective_start_date AS rate_date
  FROM sal
  JOIN cur ON cur.assignment_id = sal.assignment_id
  JOIN lastc ON lastc.person_id = sal.person_id AND lastc.assignment_id = sal.assignment_id
),
r AS (
  SELECT p.*,
         CAST(CASE WHEN p.currency_code = p.target_currency THEN 1
                   WHEN cr.conversion_rate = 0 THEN 1
                   ELSE cr.conversion_rate END AS DECIMAL(18, 10)) AS conversion_rate
  FROM p LEFT JOIN currency_rates cr
    ON cr.conversion_type = 'Corporate' AND cr.from_currency = p.currency_code
   AND cr.to_currency = p.target_currency AND cr.conversion_date = p.rate_date
)
SELECT salary_id, person_id, assignment_id, date_from, salary_amount, currency_code, target_currency,
       rate_date, conversion_rate, CAST(salary_amount AS DECIMAL(37, 12)) * conversion_rate AS amount_converted
FROM r
