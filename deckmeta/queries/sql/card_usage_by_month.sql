WITH dated AS (
    SELECT * FROM deck_contents JOIN tournament_facts USING (tournament_id)
), months AS (
    SELECT month_start, count(DISTINCT (tournament_id, player_id)) AS month_lists FROM dated GROUP BY ALL
)
SELECT month_start, card, count(*) AS lists, count(*) / month_lists AS inclusion_rate, avg(copies) AS avg_copies,
    rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC)::INTEGER AS usage_rank,
    date_diff('month', min(month_start) OVER (PARTITION BY card), month_start)::INTEGER AS months_since_debut
FROM dated
JOIN months USING (month_start)
GROUP BY month_start, card, month_lists
