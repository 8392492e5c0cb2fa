WITH cycles AS (
  SELECT DISTINCT plan_id, period_name, start_date, end_date FROM comp_plans WHERE language = 'US'
),
pay AS (
  SELECT c.plan_id, c.period_name, at_end, s.person_id, s.assignment_id,
         arg_max(s.salary_amount, (s.date_from, s.salary_id)) AS amount,
         arg_max(s.currency_code, (s.date_from, s.salary_id)) AS currency
  FROM cycles c CROSS JOIN (VALUES (false), (true)) AS ends(at_end)
  JOIN salary_history s ON s.assignment_type <> 'O'
   AND CASE WHEN at_end THEN c.end_date ELSE c.start_date END BETWEEN s.date_from AND COALESCE(s.date_to, DATE '4712-12-31')
  GROUP BY ALL
),
units AS (
  SELECT DISTINCT c.plan_id, c.period_name, a.person_id, a.assignment_id, a.business_unit_id
  FROM cycles c JOIN assignment_versions a ON a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
   AND c.end_date BETWEEN a.effective_start_date AND COALESCE(a.effective_end_date, DATE '4712-12-31')
)
SELECT u.plan_id, u.period_name, u.business_unit_id, a.currency AS currency_code, count(*) AS assignments,
       count(*) FILTER (b.amount > a.amount) AS raised, CAST(sum(a.amount) AS DECIMAL(28, 2)) AS total_at_start,
       CAST(sum(b.amount) AS DECIMAL(28, 2)) AS total_at_end,
       100 * CAST(sum(b.amount) - sum(a.amount) AS DOUBLE) / NULLIF(CAST(sum(a.amount) AS DOUBLE), 0) AS raise_pct
FROM units u
JOIN pay a ON NOT a.at_end AND a.plan_id = u.plan_id AND a.period_name = u.period_name
 AND a.person_id = u.person_id AND a.assignment_id = u.assignment_id
JOIN pay b ON b.at_end AND b.plan_id = u.plan_id AND b.period_name = u.period_name
 AND b.person_id = u.person_id AND b.assignment_id = u.assignment_id AND b.currency = a.currency
GROUP BY 1, 2, 3, 4
