WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
)
SELECT DISTINCT person_id, assignment_id, period_of_service_id, actual_termination_date
FROM assignment_versions, plan
WHERE assignment_type = 'E' AND actual_termination_date BETWEEN plan.ps AND plan.pe
