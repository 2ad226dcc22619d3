WITH totals AS (
    SELECT extension_max, deck2 AS deck, deck1 AS counter_deck, sum(total_match)::BIGINT AS total_match,
        sum(match_win)::BIGINT AS match_win, sum(match_win) / sum(total_match) AS win_rate
    FROM matchup_stats
    JOIN tournament_eras USING (tournament_id)
    WHERE deck1 <> deck2 AND extension_max IS NOT NULL
    GROUP BY extension_max, deck1, deck2
)
SELECT extension_max, deck,
    row_number() OVER (PARTITION BY extension_max, deck ORDER BY win_rate DESC, total_match DESC, counter_deck)::INTEGER
        AS counter_rank,
    counter_deck, total_match, match_win, win_rate
FROM totals
WHERE total_match >= 10 AND win_rate > 0.5
QUALIFY counter_rank <= 3
