SELECT week_start, deck, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
FROM dated_entries
GROUP BY week_start, deck
