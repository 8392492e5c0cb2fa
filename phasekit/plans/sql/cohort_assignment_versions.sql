WITH cohort AS (
  SELECT DISTINCT a.person_id, a.assignment_id
  FROM assignment_versions a
  WHERE a.person_id IN (SELECT person_id FROM persons WHERE person_number LIKE '%')
)
SELECT a.assignment_id, a.person_id, a.business_unit_id, a.assignment_status_type,
       a.effective_start_date, a.effective_end_date
FROM (SELECT DISTINCT * FROM assignment_versions) a
JOIN cohort c ON c.person_id = a.person_id AND c.assignment_id = a.assignment_id
