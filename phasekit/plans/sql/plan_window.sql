SELECT plan_id, plan_name, period_name, start_date, end_date, freeze_date
FROM comp_plans
WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
