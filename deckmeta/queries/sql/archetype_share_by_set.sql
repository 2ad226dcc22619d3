SELECT extension_max, deck, count(*) AS entries, count(DISTINCT player_id) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY extension_max) AS share,
    rank() OVER (PARTITION BY extension_max ORDER BY count(*) DESC)::INTEGER AS popularity_rank
FROM named_entries
JOIN tournament_eras USING (tournament_id)
WHERE extension_max IS NOT NULL
GROUP BY extension_max, deck
