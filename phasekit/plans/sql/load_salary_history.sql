SELECT DISTINCT salary_id, person_id, assignment_id, NULLIF(assignment_type, '') AS assignment_type,
       date_from, COALESCE(date_to, DATE '4712-12-31') AS date_to, salary_amount,
       NULLIF(currency_code, '') AS currency_code, NULLIF(salary_reason_code, '') AS salary_reason_code,
       last_update_date
FROM salary_history
