WITH p AS (
  SELECT DISTINCT plan_id, period_name, start_date, end_date, freeze_date,
         CAST(date_trunc('quarter', start_date) AS DATE) AS q
  FROM comp_plans WHERE language = 'US'
)
SELECT plan_id, period_name, start_date, end_date, freeze_date,
       CAST(date_trunc('year', start_date) AS DATE) AS year_start,
       CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS q1_end,
       CAST(q + INTERVAL 9 MONTH - INTERVAL 1 DAY AS DATE) AS q3_end,
       CAST(q + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS year_end
FROM p
