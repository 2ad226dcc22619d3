SELECT tournament_id, player_id,
    count(*) FILTER (winner_looser = 'Winner') AS wins,
    count(*) FILTER (winner_looser = 'Looser') AS losses,
    count(*) FILTER (winner_looser = 'Draw') AS draws
FROM label_outcomes
GROUP BY ALL
