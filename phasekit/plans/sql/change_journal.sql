WITH entries AS (
  SELECT 'ASSIGNMENT' AS change, person_id, assignment_id, effective_start_date AS start_date, effective_end_date AS end_date,
         last_update_date AS recorded_at FROM (SELECT DISTINCT * FROM assignment_versions)
  UNION ALL
  SELECT 'SALARY', person_id, assignment_id, date_from, date_to, last_update_date FROM (SELECT DISTINCT * FROM salary_history)
),
numbered AS (
  SELECT row_number() OVER (ORDER BY recorded_at, change, person_id, assignment_id, start_date, end_date NULLS LAST) AS seq, * FROM entries
)
SELECT *, lag(seq) OVER (PARTITION BY person_id ORDER BY seq) AS previous_seq, lead(recorded_at) OVER (ORDER BY seq) AS next_recorded_at
FROM numbered
