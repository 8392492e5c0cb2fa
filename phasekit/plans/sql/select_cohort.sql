SELECT DISTINCT a.person_id, a.assignment_id
FROM assignment_versions a
WHERE a.person_id IN (SELECT person_id FROM persons WHERE person_number LIKE '%')
