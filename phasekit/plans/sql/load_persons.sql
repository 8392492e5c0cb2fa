SELECT DISTINCT person_id, NULLIF(person_number, '') AS person_number, NULLIF(name_type, '') AS name_type,
       NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
       effective_start_date, effective_end_date
FROM persons
