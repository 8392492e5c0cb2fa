WITH plan AS (
  SELECT start_date AS ps, end_date AS pe FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
v AS (
  SELECT DISTINCT a.assignment_id, a.person_id, a.business_unit_id, a.organization_id, a.contract_type,
         a.fte, a.reason_code, a.effective_start_date, a.effective_end_date
  FROM assignment_versions a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe
    AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
),
c AS (
  SELECT v.assignment_id, v.person_id, v.effective_start_date,
         greatest(v.effective_start_date, plan.ps) AS clipped_start,
         least(COALESCE(v.effective_end_date, DATE '4712-12-31'), plan.pe) AS clipped_end
  FROM v, plan
)
SELECT assignment_id, person_id, effective_start_date, clipped_start, clipped_end,
       CAST(date_diff('day', clipped_start, clipped_end) + 1 AS INTEGER) AS presence_days
FROM c
