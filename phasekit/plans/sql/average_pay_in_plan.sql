WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
converted AS (SELECT DISTINCT * FROM ({convert_salary_versions}) AS c),
weighted AS (
  SELECT c.*, (SELECT count(*) FROM generate_series(greatest(s.date_from, plan.ps),
                 least(COALESCE(s.date_to, DATE '4712-12-31'), plan.pe), INTERVAL 1 DAY)) AS days
  FROM converted c JOIN (SELECT DISTINCT * FROM salary_history) s ON s.salary_id = c.salary_id, plan
  WHERE s.assignment_type <> 'O'
)
SELECT person_id, assignment_id, target_currency, rate_date, CAST(sum(days) AS BIGINT) AS paid_days,
       CASE WHEN count(*) = count(amount_converted)
            THEN CAST(sum(CAST(amount_converted AS DECIMAL(31, 12)) * CAST(days AS DECIMAL(6, 0))) AS DOUBLE) / sum(days) END AS average_salary
FROM weighted GROUP BY 1, 2, 3, 4
