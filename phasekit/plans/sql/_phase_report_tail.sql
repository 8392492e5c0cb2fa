-- Shared end of the phasing statements: numbering and the rate, after a CTE
-- named closed.
{_phase_rekeyed},
numbered AS (
  SELECT r.*, row_number() OVER (
    PARTITION BY person_id, c_assignment_id
    ORDER BY effective_start_date_corrected DESC NULLS FIRST, effective_end_date_corrected DESC NULLS FIRST,
             effective_start_date DESC NULLS FIRST, effective_end_date DESC NULLS FIRST,
             person_number DESC NULLS FIRST, assignment_id DESC NULLS FIRST, last_name DESC NULLS FIRST,
             first_name DESC NULLS FIRST, bu_name DESC NULLS FIRST, bu_id DESC NULLS FIRST,
             fte DESC NULLS FIRST, department_name DESC NULLS FIRST, contract DESC NULLS FIRST,
             situation DESC NULLS FIRST, freeze_situation DESC NULLS FIRST, reason_code DESC NULLS FIRST,
             target_rate DESC NULLS FIRST, salary_amount DESC NULLS FIRST, currency DESC NULLS FIRST,
             actual_termination_date DESC NULLS FIRST, last_currency_for_assignment ASC NULLS LAST,
             assignment_number ASC NULLS LAST, c_start ASC NULLS LAST
  ) AS row_num
  FROM rekeyed r
)
SELECT n.person_number, n.person_id, n.c_assignment_id AS assignment_id, n.assignment_number,
       n.last_name, n.first_name, n.bu_name, n.bu_id, n.fte, n.contract, n.department_name, n.situation,
       n.freeze_situation, n.reason_code,
       n.salary_amount * CAST(CASE WHEN n.currency = n.last_currency_for_assignment THEN 1
                                   WHEN r.rate = 0 THEN 1 ELSE r.rate END AS DECIMAL(18, 10))
         AS salary_amount_converted,
       n.currency, n.last_currency_for_assignment, n.target_rate, n.effective_start_date_corrected,
       n.effective_end_date_adjusted, n.presence_days, p.fz AS freeze_date, n.row_num
FROM numbered n
CROSS JOIN plan p
LEFT JOIN rates r
  ON r.rate_from = n.currency AND r.rate_to = n.last_currency_for_assignment AND r.rate_day = n.c_start
