SELECT e.person_id, e.assignment_id, e.element_entry_id, e.screen_entry_value AS target_rate,
       e.effective_start_date AS start_date, e.entry_end_date AS end_date
FROM (SELECT DISTINCT * FROM element_entries) e
WHERE e.element_name = 'Bonus Target' AND e.input_name = 'Target Rate'
  AND e.effective_start_date BETWEEN e.value_start_date AND e.value_end_date
  AND e.effective_start_date BETWEEN e.entry_start_date AND e.entry_end_date
  AND e.person_id IN (SELECT person_id FROM persons)
