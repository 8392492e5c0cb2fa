SELECT DISTINCT assignment_id, person_id, NULLIF(assignment_number, '') AS assignment_number,
       NULLIF(assignment_type, '') AS assignment_type,
       NULLIF(assignment_status_type, '') AS assignment_status_type,
       business_unit_id, organization_id, NULLIF(contract_type, '') AS contract_type, fte,
       NULLIF(reason_code, '') AS reason_code, period_of_service_id, actual_termination_date,
       effective_start_date, COALESCE(effective_end_date, DATE '4712-12-31') AS effective_end_date,
       last_update_date
FROM assignment_versions
