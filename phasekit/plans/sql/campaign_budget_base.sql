WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
employed AS (
  SELECT DISTINCT person_id, assignment_id, business_unit_id FROM assignment_versions, plan
  WHERE assignment_type = 'E' AND assignment_status_type = 'ACTIVE'
    AND fz BETWEEN effective_start_date AND COALESCE(effective_end_date, DATE '4712-12-31')
),
tiers AS (
  SELECT DISTINCT person_id, CASE WHEN freeze_situation IN ('C3a', 'C3b', 'C3c', 'C3d') OR regexp_full_match(freeze_situation, 'C([4-9]|1[0-5])') THEN 'PI'
              WHEN freeze_situation IN ('DG', 'DGA', 'DR') THEN 'DIR'
              WHEN freeze_situation IN ('C1', 'C2') THEN freeze_situation ELSE 'OTHER' END AS tier_group
  FROM ({freeze_situation}) AS f
),
priced AS (
  SELECT s.person_id, s.assignment_id, s.salary_amount,
         CASE WHEN s.currency_code = 'EUR' OR r.conversion_rate = 0 THEN 1 ELSE r.conversion_rate END AS rate
  FROM ({salary_at_freeze}) AS s CROSS JOIN plan
  LEFT JOIN currency_rates r ON r.conversion_type = 'Corporate' AND r.to_currency = 'EUR'
   AND r.from_currency = s.currency_code AND r.conversion_date = plan.fz
),
rows AS (
  SELECT e.*, COALESCE(t.tier_group, 'ToutCollab') AS tier_group, p.salary_amount, p.rate
  FROM employed e LEFT JOIN tiers t ON t.person_id = e.person_id
  LEFT JOIN priced p ON p.person_id = e.person_id AND p.assignment_id = e.assignment_id
)
SELECT business_unit_id, tier_group, count(DISTINCT person_id) AS people, count(DISTINCT (person_id, assignment_id)) AS assignments,
       count(DISTINCT (person_id, assignment_id)) FILTER (rate IS NULL) AS unpriced,
       CAST(sum(CAST(salary_amount AS DECIMAL(20, 2)) * CAST(rate AS DECIMAL(18, 10))) AS DECIMAL(38, 12)) AS salary_total
FROM rows GROUP BY 1, 2
