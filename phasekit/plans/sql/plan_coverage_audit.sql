-- Counts day by day, one row per assignment and day of the plan.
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
keys AS (SELECT DISTINCT person_id, assignment_id FROM versions),
employed AS (
  SELECT v.person_id, v.assignment_id, d.day, count(*) AS n FROM versions v
  JOIN days d ON d.day BETWEEN v.effective_start_date AND COALESCE(v.effective_end_date, DATE '4712-12-31')
  GROUP BY 1, 2, 3
),
paid AS (
  SELECT DISTINCT s.person_id, s.assignment_id, d.day FROM salary_history s
  JOIN days d ON d.day BETWEEN s.date_from AND COALESCE(s.date_to, DATE '4712-12-31')
  WHERE s.assignment_type <> 'O'
)
SELECT k.person_id, k.assignment_id, count(e.day) AS employed_days, count(e.day) FILTER (e.n > 1) AS conflict_days,
       count(e.day) FILTER (p.day IS NULL) AS unpaid_days
FROM keys k
LEFT JOIN employed e ON e.person_id = k.person_id AND e.assignment_id = k.assignment_id
LEFT JOIN paid p ON p.person_id = e.person_id AND p.assignment_id = e.assignment_id AND p.day = e.day
GROUP BY 1, 2
