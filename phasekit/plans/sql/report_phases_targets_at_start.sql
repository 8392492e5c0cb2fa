WITH settings AS (SELECT 'at_start' AS target_join),
{_phase_neighbours},
{_phase_closed},
{_phase_report_tail}
