WITH two_seated AS (
    SELECT * FROM label_outcomes WHERE tournament_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY match_id) = 2
)
SELECT match_id, own.tournament_id, own.player_id, other.player_id AS opponent_id,
    own.winner_looser AS own_label, other.winner_looser AS opponent_label
FROM two_seated own
JOIN two_seated other USING (match_id)
WHERE own.player_id <> other.player_id
