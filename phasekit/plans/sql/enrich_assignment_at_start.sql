WITH a AS (SELECT DISTINCT * FROM assignment_versions),
n AS (
  SELECT DISTINCT person_id, person_number, NULLIF(first_name, '') AS first_name,
         NULLIF(last_name, '') AS last_name, effective_start_date, effective_end_date
  FROM persons WHERE name_type = 'GLOBAL'
),
named AS (
  SELECT DISTINCT a.assignment_id, a.person_id, a.effective_start_date, a.organization_id,
         a.business_unit_id, a.contract_type, n.person_number, n.first_name, n.last_name,
         a.assignment_number, a.assignment_type, a.assignment_status_type, a.fte, a.reason_code,
         a.period_of_service_id, a.actual_termination_date, a.effective_end_date, a.last_update_date
  FROM a JOIN n ON a.person_id = n.person_id AND n.effective_start_date <= a.effective_start_date
    AND a.effective_start_date <= COALESCE(n.effective_end_date, DATE '4712-12-31')
)
SELECT x.assignment_id, x.person_id, x.effective_start_date, x.person_number, x.first_name, x.last_name,
       d.name AS department_name, b.name AS bu_name, l.meaning AS contract_label
FROM named x
LEFT JOIN organizations d ON d.org_type = 'DEPARTMENT' AND d.org_id = x.organization_id
  AND d.effective_start_date <= x.effective_start_date
  AND x.effective_start_date <= COALESCE(d.effective_end_date, DATE '4712-12-31')
LEFT JOIN organizations b ON b.org_type = 'BU' AND b.org_id = x.business_unit_id
  AND b.effective_start_date <= x.effective_start_date
  AND x.effective_start_date <= COALESCE(b.effective_end_date, DATE '4712-12-31')
LEFT JOIN code_labels l ON l.lookup_type = 'CONTRACT_TYPE' AND l.language = 'F' AND l.lookup_code = x.contract_type
