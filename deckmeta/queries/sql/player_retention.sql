WITH activity AS (
    SELECT DISTINCT player_id, month_start, min(month_start) OVER (PARTITION BY player_id) AS cohort_month
    FROM entrants
    JOIN tournament_facts USING (tournament_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT player_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_later, count(*) AS players,
    cohort_size, count(*) / cohort_size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
