SELECT month_start, deck, count(*) AS entries, sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_entries,
    entries / month_entries AS share
FROM dated_entries
GROUP BY month_start, deck
