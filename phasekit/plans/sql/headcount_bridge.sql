WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', ps), pe, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM plan
),
eves AS (
  SELECT month_start, is_end, CASE WHEN is_end THEN last_day(month_start) ELSE month_start - 1 END AS day
  FROM months CROSS JOIN (VALUES (false), (true)) AS ends(is_end)
),
present AS (
  SELECT DISTINCT e.month_start, e.is_end, a.person_id, a.business_unit_id FROM eves e JOIN assignment_versions a
    ON a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE' AND a.business_unit_id IS NOT NULL
   AND e.day BETWEEN a.effective_start_date AND COALESCE(a.effective_end_date, DATE '4712-12-31')
),
moves AS (
  SELECT COALESCE(a.month_start, b.month_start) AS month_start, COALESCE(a.business_unit_id, b.business_unit_id) AS business_unit_id,
         a.person_id IS NOT NULL AS before, b.person_id IS NOT NULL AS after, COALESCE(a.person_id, b.person_id) AS person_id
  FROM (SELECT * FROM present WHERE NOT is_end) a FULL JOIN (SELECT * FROM present WHERE is_end) b
    ON a.month_start = b.month_start AND a.person_id = b.person_id AND a.business_unit_id = b.business_unit_id
),
known AS (
  SELECT m.*, EXISTS (SELECT 1 FROM present p WHERE p.month_start = m.month_start AND p.person_id = m.person_id AND p.is_end <> m.after) AS elsewhere
  FROM moves m
)
SELECT month_start, business_unit_id, count(*) FILTER (before) AS opening,
       count(*) FILTER (after AND NOT before AND NOT elsewhere) AS joined, count(*) FILTER (after AND NOT before AND elsewhere) AS moved_in,
       count(*) FILTER (before AND NOT after AND elsewhere) AS moved_out, count(*) FILTER (before AND NOT after AND NOT elsewhere) AS departed,
       count(*) FILTER (after) AS closing
FROM known GROUP BY 1, 2
