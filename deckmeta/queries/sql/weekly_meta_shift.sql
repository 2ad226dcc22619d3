WITH weeks AS (
    SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS last_week,
        sum(entries)::BIGINT AS entries, count(*) AS archetypes, count(*) FILTER (week_start = debut) AS new_archetypes,
        first(deck ORDER BY share DESC, deck) AS top_deck, 1 / sum(share * share) AS effective_archetypes
    FROM (SELECT *, min(week_start) OVER (PARTITION BY deck) AS debut FROM weekly_shares)
    GROUP BY week_start
), moves AS (
    SELECT weeks.week_start, abs(sum(if(field.week_start = last_week, -share, share))) AS moved
    FROM weeks
    JOIN weekly_shares field ON field.week_start BETWEEN last_week AND weeks.week_start
    GROUP BY weeks.week_start, deck
)
SELECT * EXCLUDE (last_week)
FROM weeks
LEFT JOIN (SELECT week_start, sum(moved) / 2 AS shift FROM moves GROUP BY week_start) USING (week_start)
