WITH appearances AS (
    SELECT *, count(deck) OVER (PARTITION BY player_id, deck) AS times_played
    FROM entrant_facts
    LEFT JOIN tournament_facts USING (tournament_id)
    LEFT JOIN match_records USING (tournament_id, player_id)
    LEFT JOIN named_entries USING (tournament_id, player_id)
)
SELECT player_id, count(*) AS tournament_count, count(*) FILTER (final_placing = 1) AS titles,
    min(played_at) AS first_played, max(played_at) AS last_played, coalesce(sum(wins), 0)::BIGINT AS wins,
    coalesce(sum(losses), 0)::BIGINT AS losses, coalesce(sum(draws), 0)::BIGINT AS draws,
    count(DISTINCT deck) AS archetypes, first(deck ORDER BY times_played DESC, deck) AS main_deck
FROM appearances
GROUP BY player_id
