WITH played AS (
    SELECT * FROM named_entries JOIN match_records USING (tournament_id, player_id)
), overall AS (
    SELECT deck, sum(wins + losses)::BIGINT AS all_matches, sum(wins)::BIGINT AS all_wins FROM played GROUP BY ALL
), holding AS (
    SELECT deck, card, sum(wins + losses)::BIGINT AS matches_with, sum(wins)::BIGINT AS wins_with
    FROM played
    JOIN deck_contents USING (tournament_id, player_id)
    GROUP BY ALL
)
SELECT holding.*, all_matches - matches_with AS matches_without, all_wins - wins_with AS wins_without,
    wins_with / matches_with AS win_rate_with, wins_without / matches_without AS win_rate_without
FROM holding
JOIN overall USING (deck)
WHERE matches_with >= 20 AND all_matches - matches_with >= 20
