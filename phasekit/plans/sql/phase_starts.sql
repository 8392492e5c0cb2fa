WITH a AS (SELECT DISTINCT * FROM assignment_versions),
r AS (
  SELECT *, min(effective_start_date) OVER (
    PARTITION BY person_id, business_unit_id, fte, organization_id, assignment_status_type) AS first_start
  FROM a
)
SELECT assignment_id, person_id, business_unit_id, fte, organization_id, assignment_status_type,
       reason_code, effective_start_date, effective_end_date
FROM r WHERE effective_start_date = first_start
