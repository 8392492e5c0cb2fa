WITH a AS (SELECT DISTINCT * FROM assignment_versions),
m AS (SELECT assignment_id AS m_id, max(effective_start_date) AS m_start FROM a GROUP BY assignment_id)
SELECT DISTINCT assignment_id, person_id, assignment_status_type, business_unit_id, organization_id,
       reason_code, actual_termination_date, effective_start_date, effective_end_date
FROM a JOIN m ON a.assignment_id = m.m_id AND a.effective_start_date = m.m_start
