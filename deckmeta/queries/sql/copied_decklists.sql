WITH built AS (
    SELECT tournament_id, player_id, list({'card': card, 'copies': copies} ORDER BY card) AS contents
    FROM deck_contents
    GROUP BY ALL
)
SELECT first(tournament_id ORDER BY played_at NULLS LAST, tournament_id) AS first_tournament_id,
    first(player_id ORDER BY played_at NULLS LAST, tournament_id, player_id) AS first_player_id,
    min(played_at) AS first_played, contents, count(*) AS lists, count(DISTINCT player_id) AS players,
    count(DISTINCT tournament_id) AS tournament_count
FROM built
LEFT JOIN tournament_facts USING (tournament_id)
GROUP BY contents
HAVING players > 1
