WITH settings AS (SELECT 'overlap' AS target_join),
{_phase_neighbours}
SELECT DISTINCT person_number, person_id, assignment_id, last_name, first_name, effective_start_date,
       effective_end_date, bu_name, bu_id, fte, department_name, contract, situation,
       freeze_situation, reason_code, target_rate, salary_amount, currency,
       actual_termination_date
FROM changes WHERE src = 'assignment'
