WITH sides AS (
    SELECT tournament_id, match_id, deck, winner_looser = 'Winner' AS won
    FROM label_outcomes
    JOIN deck_archetypes USING (tournament_id, player_id)
    WHERE winner_looser <> 'Draw'
)
SELECT own.tournament_id, own.deck AS deck1, other.deck AS deck2, count(*) AS total_match,
    count(*) FILTER (own.won) AS match_win, count(*) FILTER (NOT own.won) AS match_loose
FROM sides own
LEFT JOIN sides other ON own.match_id = other.match_id AND own.won <> other.won
GROUP BY ALL
