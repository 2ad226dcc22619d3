WITH scored AS (
    SELECT tournament_id, player_id, count(*) FILTER (own_label = 'Winner') AS wins,
        count(*) FILTER (own_label = 'Looser') AS losses, count(*) FILTER (own_label = 'Draw') AS draws,
        3 * wins + draws AS points
    FROM player_views
    GROUP BY tournament_id, player_id
), opposition AS (
    SELECT seen.tournament_id, seen.player_id, sum(points)::BIGINT AS opponent_points
    FROM player_views seen
    JOIN scored ON scored.tournament_id = seen.tournament_id AND scored.player_id = seen.opponent_id
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tournament_id ORDER BY points DESC, opponent_points DESC)::INTEGER AS standing
FROM scored
JOIN opposition USING (tournament_id, player_id)
