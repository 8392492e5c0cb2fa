SELECT DISTINCT element_entry_id, person_id, assignment_id, NULLIF(element_name, '') AS element_name,
       NULLIF(input_name, '') AS input_name, NULLIF(screen_entry_value, '') AS screen_entry_value,
       effective_start_date, entry_start_date, entry_end_date, value_start_date, value_end_date
FROM element_entries
