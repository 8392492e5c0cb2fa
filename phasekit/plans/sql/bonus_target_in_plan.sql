-- Prices every day of the plan on its own.
WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
versions AS (
  SELECT DISTINCT a.* FROM assignment_versions a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
),
days AS (SELECT CAST(unnest(generate_series(ps, pe, INTERVAL 1 DAY)) AS DATE) AS day FROM plan),
employed AS (
  SELECT DISTINCT v.person_id, v.assignment_id, d.day FROM versions v
  JOIN days d ON d.day BETWEEN v.effective_start_date AND COALESCE(v.effective_end_date, DATE '4712-12-31')
),
paid AS (
  SELECT s.person_id, s.assignment_id, d.day, arg_max(s.salary_amount, (s.date_from, s.salary_id)) AS amount,
         arg_max(s.currency_code, (s.date_from, s.salary_id)) AS currency_code
  FROM salary_history s JOIN days d ON d.day BETWEEN s.date_from AND COALESCE(s.date_to, DATE '4712-12-31')
  WHERE s.assignment_type <> 'O' GROUP BY 1, 2, 3
),
targets AS (
  SELECT t.person_id, d.day, arg_max(COALESCE(t.target_rate, ''), (t.start_date, t.element_entry_id)) AS target
  FROM ({target_rate_history}) AS t JOIN days d ON d.day BETWEEN t.start_date AND COALESCE(t.end_date, DATE '4712-12-31')
  GROUP BY 1, 2
),
rated AS (
  SELECT p.*, CASE WHEN regexp_full_match(trim(t.target), '[0-9]+([.][0-9]+)?') THEN CAST(trim(t.target) AS DOUBLE) END AS rate
  FROM employed e JOIN paid p ON p.person_id = e.person_id AND p.assignment_id = e.assignment_id AND p.day = e.day
  LEFT JOIN targets t ON t.person_id = e.person_id AND t.day = e.day
)
SELECT person_id, assignment_id, currency_code, count(*) AS paid_days, count(rate) AS target_days,
       COALESCE(sum(CAST(amount AS DOUBLE) * rate / 100), 0) / (SELECT count(*) FROM days) AS bonus_amount
FROM rated GROUP BY 1, 2, 3
