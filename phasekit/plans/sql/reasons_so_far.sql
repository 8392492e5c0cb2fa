WITH versions AS (
  SELECT DISTINCT person_id, assignment_id, effective_start_date, NULLIF(reason_code, '') AS reason_code FROM assignment_versions
)
SELECT v.*,
  (SELECT w.reason_code FROM versions w WHERE w.person_id = v.person_id
   ORDER BY w.effective_start_date, w.assignment_id, w.reason_code NULLS LAST LIMIT 1) AS first_reason,
  (SELECT w.reason_code FROM versions w WHERE w.person_id = v.person_id AND w.effective_start_date <= v.effective_start_date
   ORDER BY w.effective_start_date DESC, w.assignment_id DESC, w.reason_code DESC NULLS LAST LIMIT 1) AS latest_reason
FROM versions v
