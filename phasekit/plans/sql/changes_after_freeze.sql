WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
late AS (
  SELECT 'ASSIGNMENT' AS change, person_id, assignment_id, NULLIF(reason_code, '') AS reason_code,
         effective_start_date AS start_date, effective_end_date AS end_date, last_update_date
  FROM (SELECT DISTINCT * FROM assignment_versions) WHERE assignment_type = 'E'
  UNION ALL
  SELECT 'SALARY', person_id, assignment_id, NULLIF(salary_reason_code, ''), date_from, date_to, last_update_date
  FROM (SELECT DISTINCT * FROM salary_history) WHERE assignment_type <> 'O'
)
SELECT change, person_id, assignment_id, reason_code, start_date, COALESCE(end_date, DATE '4712-12-31') AS end_date,
       CAST(last_update_date AS DATE) AS recorded_on, CASE WHEN start_date <= fz THEN 'Y' ELSE 'N' END AS is_backdated
FROM late, plan
WHERE start_date <= pe AND COALESCE(end_date, DATE '4712-12-31') >= ps AND CAST(last_update_date AS DATE) > fz
