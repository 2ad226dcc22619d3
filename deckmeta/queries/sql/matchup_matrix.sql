SELECT deck1, deck2, count(DISTINCT tournament_id) AS tournament_count, sum(total_match)::BIGINT AS total_match,
    sum(match_win)::BIGINT AS match_win, sum(match_loose)::BIGINT AS match_loose,
    sum(match_win) / sum(total_match) AS win_rate
FROM matchup_stats
WHERE deck1 IS NOT NULL AND deck2 IS NOT NULL
GROUP BY deck1, deck2
