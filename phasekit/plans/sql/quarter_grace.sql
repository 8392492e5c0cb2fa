WITH plan AS (
  SELECT start_date AS ps, end_date AS pe, freeze_date AS fz,
         make_date(year(start_date), 1, 1) AS year_start, make_date(year(start_date), 3, 31) AS q1_end,
         make_date(year(start_date), 9, 30) AS q3_end, make_date(year(start_date), 12, 31) AS year_end
  FROM comp_plans
  WHERE language = 'US' AND plan_name = 'Annual Salary Review' AND period_name = 'ASR - 2023'
),
a AS (SELECT DISTINCT * FROM assignment_versions),
s AS (
  SELECT *, min(effective_start_date) OVER (
    PARTITION BY person_id, business_unit_id, fte, organization_id, assignment_status_type) AS first_start
  FROM a
),
w AS (
  SELECT s.person_id, s.assignment_id, s.reason_code, s.effective_start_date, s.effective_end_date,
         lead(s.effective_start_date) OVER o AS next_start,
         row_number() OVER o AS n_first,
         row_number() OVER (PARTITION BY s.person_id
                            ORDER BY s.effective_start_date DESC NULLS FIRST, s.effective_end_date DESC NULLS FIRST,
                                     s.assignment_id DESC NULLS FIRST, s.reason_code DESC NULLS FIRST,
                                     s.business_unit_id DESC NULLS FIRST, s.fte DESC NULLS FIRST,
                                     s.organization_id DESC NULLS FIRST,
                                     s.assignment_status_type DESC NULLS FIRST) AS n_last
  FROM s, plan
  WHERE s.effective_start_date = s.first_start
    AND s.effective_start_date <= plan.pe
    AND (s.effective_end_date >= plan.ps OR s.effective_end_date IS NULL)
  WINDOW o AS (PARTITION BY s.person_id
               ORDER BY s.effective_start_date NULLS LAST, s.effective_end_date NULLS LAST, s.assignment_id NULLS LAST,
                        s.reason_code NULLS LAST, s.business_unit_id NULLS LAST, s.fte NULLS LAST,
                        s.organization_id NULLS LAST, s.assignment_status_type NULLS LAST)
),
sections AS (
  SELECT lookup_code FROM code_labels
  WHERE lookup_type = 'PROFILE_SECTION' AND language = 'F'
    AND meaning IN ('Cercle dirigeants Groupe', 'Cercle dirigeants Entités', 'Personnel identifié')
),
tiered AS (
  SELECT DISTINCT tp.person_id
  FROM (SELECT DISTINCT * FROM profile_items) i
  JOIN talent_profiles tp ON tp.profile_id = i.profile_id CROSS JOIN plan
  WHERE CAST(i.section_id AS VARCHAR) IN (SELECT lookup_code FROM sections)
    AND CASE WHEN i.attribute_date2 <= plan.fz THEN i.attribute2
             WHEN i.attribute_date1 <= plan.fz AND i.attribute_date2 IS NULL THEN i.attribute1 END IS NOT NULL
),
c AS (
  SELECT w.*, t.person_id IS NOT NULL AS has_tier,
         CASE WHEN w.effective_start_date < plan.ps THEN plan.ps ELSE w.effective_start_date END AS start_c,
         CAST(CASE
           WHEN w.effective_end_date IS NULL AND w.next_start IS NULL THEN plan.pe
           WHEN w.effective_end_date IS NULL OR w.effective_end_date <> w.next_start + 1 THEN w.next_start - 1
           WHEN w.effective_end_date > plan.pe THEN plan.pe
           ELSE w.effective_end_date
         END AS DATE) AS end_c
  FROM w CROSS JOIN plan LEFT JOIN tiered t ON t.person_id = w.person_id
),
g AS (
  SELECT c.*,
         CASE WHEN NOT has_tier AND n_first = 1 AND reason_code = 'MIG'
                  AND effective_start_date BETWEEN plan.year_start AND plan.q1_end
              THEN plan.year_start ELSE start_c END AS start_adjusted,
         CASE WHEN NOT has_tier AND n_last = 1 AND reason_code = 'MOG' AND end_c >= plan.q3_end
              THEN plan.year_end ELSE end_c END AS end_adjusted
  FROM c CROSS JOIN plan
)
SELECT person_id, assignment_id, reason_code, effective_start_date, effective_end_date, start_c, end_c,
       has_tier, start_adjusted, end_adjusted,
       CAST(date_diff('day', start_adjusted, end_adjusted) + 1 AS INTEGER) AS days
FROM g
