WITH s AS (SELECT DISTINCT * FROM salary_history)
SELECT salary_id, person_id, assignment_id, date_from, salary_amount,
       lag(date_from) OVER w AS prev_date_from,
       lag(salary_amount) OVER w AS prev_amount,
       lead(date_from) OVER w AS next_date_from
FROM s
WINDOW w AS (PARTITION BY person_id, assignment_id ORDER BY date_from, date_to NULLS LAST, salary_id)
