WITH s AS (SELECT DISTINCT * FROM salary_history)
SELECT salary_id, person_id, assignment_id, date_from, currency_code,
       CASE WHEN date_from = max(date_from) OVER (PARTITION BY person_id, assignment_id) THEN 'Y' ELSE 'N' END
         AS is_latest
FROM s
