WITH plan AS (
  SELECT freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
c AS (
  SELECT a.* FROM assignment_versions a, plan
  WHERE a.assignment_status_type = 'ACTIVE' AND a.assignment_type = 'E'
    AND a.business_unit_id IS NOT NULL AND a.effective_start_date <= plan.fz
),
m AS (SELECT person_id AS m_person, business_unit_id AS m_bu, max(effective_start_date) AS m_start
      FROM c GROUP BY 1, 2)
SELECT DISTINCT person_id, business_unit_id, assignment_id, assignment_number, effective_start_date
FROM c JOIN m ON c.person_id = m.m_person AND c.business_unit_id = m.m_bu AND c.effective_start_date = m.m_start
