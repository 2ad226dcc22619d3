SELECT tournament_id, player_id, match_id, score, winner_looser, deck
FROM label_outcomes
LEFT JOIN deck_archetypes USING (tournament_id, player_id)
