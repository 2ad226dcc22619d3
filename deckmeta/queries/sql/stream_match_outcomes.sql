SELECT match_id, tournament_id, count(*)::INTEGER AS players,
    coalesce(list(player_id ORDER BY player_id) FILTER (winner_looser = 'Winner'), []) AS winners,
    coalesce(list(player_id ORDER BY player_id) FILTER (winner_looser = 'Looser'), []) AS losers,
    bool_or(winner_looser = 'Draw') AS is_draw
FROM label_outcomes
GROUP BY match_id, tournament_id
