WITH settings AS (SELECT 'overlap' AS target_join),
{_phase_neighbours},
{_phase_closed},
{_phase_rekeyed},
converted AS (
  SELECT r.person_number, r.assignment_id AS phase_assignment_id, r.last_name, r.first_name,
         r.effective_start_date, r.effective_end_date, r.bu_name, r.bu_id, r.fte, r.department_name,
         r.contract, r.situation, r.freeze_situation, r.reason_code, r.target_rate, r.salary_amount,
         r.currency, r.actual_termination_date, r.prev_end_date, r.next_start_date,
         r.next_reason_code, r.last_end_of_state, r.last_end_of_assignment,
         r.effective_start_date_corrected, r.effective_end_date_corrected,
         r.effective_end_date_adjusted, r.presence_days, r.person_id,
         r.c_assignment_id AS assignment_id, r.assignment_number, r.c_start,
         r.last_currency_for_assignment,
         CAST(CASE WHEN r.currency = r.last_currency_for_assignment THEN 1
                   WHEN t.rate = 0 THEN 1 ELSE t.rate END AS DECIMAL(18, 10)) AS conversion_rate
  FROM rekeyed r
  LEFT JOIN rates t
    ON t.rate_from = r.currency AND t.rate_to = r.last_currency_for_assignment AND t.rate_day = r.c_start
)
SELECT *, salary_amount * conversion_rate AS salary_amount_converted FROM converted
