WITH a AS (SELECT DISTINCT * FROM assignment_versions),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY person_id, business_unit_id, fte, contract_type, organization_id
    ORDER BY effective_start_date, effective_end_date NULLS LAST, assignment_id,
             assignment_number, assignment_type, assignment_status_type, reason_code,
             period_of_service_id, actual_termination_date, last_update_date) AS rn
  FROM a
)
SELECT person_id, business_unit_id, fte, contract_type, organization_id, assignment_id,
       effective_start_date, effective_end_date
FROM r WHERE rn = 1
