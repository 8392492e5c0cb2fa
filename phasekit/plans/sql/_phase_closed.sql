-- Shared part of the phasing statements: the closing rules of the current
-- report, as a CTE named closed.
closed AS (
  SELECT y.*, date_diff('day', y.effective_start_date_corrected, y.effective_end_date_adjusted) + 1
           AS presence_days
  FROM (
    SELECT n.*,
           CASE
             WHEN n.effective_end_date_corrected = p.eoy THEN p.eoy
             WHEN n.effective_end_date_corrected = n.actual_termination_date
                  AND n.actual_termination_date <> p.open_end AND n.situation IS NOT NULL
               THEN n.effective_end_date_corrected
             WHEN n.effective_end_date_corrected = n.actual_termination_date
                  AND n.actual_termination_date <> p.open_end AND n.situation IS NULL
                  AND n.next_start_date IS NOT NULL AND n.then_next IS NOT NULL
               THEN n.effective_end_date_corrected
             WHEN n.effective_end_date_corrected = n.actual_termination_date
                  AND n.actual_termination_date <> p.open_end AND n.situation IS NULL THEN p.eoy
             WHEN n.last_end_of_assignment = p.open_end
                  AND n.last_end_of_assignment = n.last_end_of_state THEN p.eoy
             ELSE n.next_start_c - 1
           END AS effective_end_date_adjusted
    FROM neighbours n, plan p
  ) y
)
