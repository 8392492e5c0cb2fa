WITH n AS (
  SELECT *,
         lag(date_from) OVER w AS prev_from,
         lead(date_to) OVER w AS next_to
  FROM salary_history
  WINDOW w AS (PARTITION BY person_id, assignment_id
               ORDER BY date_from, date_to NULLS LAST, salary_id, assignment_type NULLS LAST,
                        salary_amount NULLS LAST, currency_code NULLS LAST, salary_reason_code NULLS LAST,
                        last_update_date NULLS LAST)
)
SELECT salary_id, person_id, assignment_id, assignment_type, date_from, date_to, salary_amount,
       currency_code, salary_reason_code, last_update_date
FROM n
WHERE NOT COALESCE(prev_from = date_from AND next_to = date_to, FALSE)
