WITH totals AS (
    SELECT deck, count(*) AS entries, sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses,
        sum(draws)::BIGINT AS draws
    FROM entry_records
    GROUP BY deck
)
SELECT deck, entries, wins, losses, draws, p AS win_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
        AS win_rate_low
FROM (SELECT *, nullif(wins + losses, 0) AS n, wins / n AS p, 1.96::DOUBLE AS z FROM totals)
