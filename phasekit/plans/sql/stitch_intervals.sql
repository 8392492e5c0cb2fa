WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
a AS (SELECT DISTINCT * FROM assignment_versions),
s AS (
  SELECT *, min(effective_start_date) OVER (
    PARTITION BY person_id, business_unit_id, fte, organization_id, assignment_status_type) AS first_start
  FROM a
),
w AS (
  SELECT s.person_id, s.assignment_id, s.effective_start_date, s.effective_end_date,
         lead(s.effective_start_date) OVER (
           PARTITION BY s.person_id
           ORDER BY s.effective_start_date, s.effective_end_date NULLS LAST, s.assignment_id) AS next_start
  FROM s, plan
  WHERE s.effective_start_date = s.first_start
    AND s.effective_start_date <= plan.pe
    AND (s.effective_end_date >= plan.ps OR s.effective_end_date IS NULL)
),
c AS (
  SELECT w.person_id, w.assignment_id, w.effective_start_date,
         CASE WHEN w.effective_start_date < plan.ps THEN plan.ps ELSE w.effective_start_date END AS start_c,
         CASE
           WHEN w.effective_end_date IS NULL AND w.next_start IS NULL THEN plan.pe
           WHEN w.effective_end_date IS NULL OR w.effective_end_date <> w.next_start + 1 THEN w.next_start - 1
           WHEN w.effective_end_date > plan.pe THEN plan.pe
           ELSE w.effective_end_date
         END AS end_c
  FROM w, plan
)
SELECT person_id, assignment_id, effective_start_date, start_c, CAST(end_c AS DATE) AS end_c,
       CAST(date_diff('day', start_c, end_c) + 1 AS INTEGER) AS days
FROM c
