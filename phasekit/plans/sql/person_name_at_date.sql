WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
)
SELECT DISTINCT person_id, person_number, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name
FROM persons, plan
WHERE name_type = 'GLOBAL' AND effective_start_date <= plan.fz
  AND plan.fz <= COALESCE(effective_end_date, DATE '4712-12-31')
