WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
)
SELECT a.assignment_id, a.person_id, a.business_unit_id, a.organization_id, a.contract_type,
       a.fte, a.reason_code, a.effective_start_date, a.effective_end_date
FROM (SELECT DISTINCT * FROM assignment_versions) a, plan
WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
  AND a.effective_start_date <= plan.pe
  AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
