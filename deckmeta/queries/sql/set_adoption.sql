WITH played AS (
    SELECT DISTINCT month_start, tournament_id, player_id, extension
    FROM deck_lines
    JOIN ranked_printings ON card_url = full_url
    JOIN tournament_facts USING (tournament_id)
    WHERE card_count > 0
), months AS (
    SELECT month_start, count(DISTINCT (tournament_id, player_id)) AS month_lists FROM played GROUP BY ALL
)
SELECT month_start, extension, count(*) AS lists, count(*) / month_lists AS share
FROM played
JOIN months USING (month_start)
GROUP BY month_start, extension, month_lists
