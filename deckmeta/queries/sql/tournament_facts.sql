SELECT tournament_id, min(tournament_date) AS played_at,
    date_trunc('week', min(tournament_date))::DATE AS week_start,
    date_trunc('month', min(tournament_date))::DATE AS month_start,
    max(tournament_nb_players) AS field_size, min(tournament_organizer) AS organizer
FROM tournaments
GROUP BY tournament_id
