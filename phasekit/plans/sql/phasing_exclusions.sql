WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
versions AS (
  SELECT DISTINCT a.* FROM assignment_versions a, plan
  WHERE a.assignment_type = 'E' AND a.assignment_status_type = 'ACTIVE'
    AND a.effective_start_date <= plan.pe AND COALESCE(a.effective_end_date, DATE '4712-12-31') >= plan.ps
),
causes AS (
  SELECT DISTINCT v.person_id, v.assignment_id, v.business_unit_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = v.person_id
                          AND plan.fz BETWEEN p.effective_start_date AND COALESCE(p.effective_end_date, DATE '4712-12-31')) THEN 'NO_PERSON'
         WHEN NOT EXISTS (SELECT 1 FROM organizations o WHERE o.org_type = 'BU' AND o.org_id = v.business_unit_id) THEN 'NO_UNIT'
         WHEN NOT EXISTS (SELECT 1 FROM ({current_assignment}) AS c
                          WHERE c.person_id = v.person_id AND c.business_unit_id = v.business_unit_id) THEN 'NO_CURRENT_ASSIGNMENT' END AS cause
  FROM versions v, plan
)
SELECT * FROM causes WHERE cause IS NOT NULL
