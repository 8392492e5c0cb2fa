WITH settings AS (SELECT 'overlap' AS target_join),
{_phase_neighbours},
{_phase_closed}
SELECT person_number, person_id, assignment_id, last_name, first_name, effective_start_date,
       effective_end_date, bu_name, bu_id, fte, department_name, contract, situation,
       freeze_situation, reason_code, target_rate, salary_amount, currency,
       actual_termination_date, prev_end_date, next_start_date, next_reason_code,
       last_end_of_state, last_end_of_assignment, effective_start_date_corrected,
       effective_end_date_corrected, effective_end_date_adjusted, presence_days
FROM closed
