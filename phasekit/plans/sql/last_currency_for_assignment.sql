WITH m AS (
  SELECT person_id AS m_person, assignment_id AS m_assignment, max(date_from) AS m_from
  FROM salary_history GROUP BY 1, 2
)
SELECT DISTINCT s.person_id, s.assignment_id, s.currency_code
FROM salary_history s
JOIN m ON s.person_id = m.m_person AND s.assignment_id = m.m_assignment AND s.date_from = m.m_from
