WITH settings AS (SELECT 'overlap' AS target_join),
{_phase_neighbours},
{_phase_closed},
{_phase_report_tail}
