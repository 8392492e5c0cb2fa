-- Everyone is in the cohort who is in persons.
SELECT c.person_id, c.business_unit_id, c.assignment_id, c.assignment_number, c.effective_start_date, 'Y' AS in_cohort
FROM ({current_assignment}) AS c
WHERE c.person_id IN (SELECT person_id FROM persons)
