WITH s AS (SELECT DISTINCT * FROM salary_history),
n AS (
  SELECT salary_id, person_id, assignment_id, date_from, date_to,
         CAST(row_number() OVER (PARTITION BY person_id, assignment_id
                                 ORDER BY date_from DESC, date_to DESC NULLS FIRST, salary_id DESC) AS INTEGER)
           AS row_num
  FROM s
)
SELECT * FROM n WHERE row_num > 1
