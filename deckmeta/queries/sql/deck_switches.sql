SELECT from_deck, to_deck, count(*) AS moves, count(DISTINCT player_id) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY from_deck) AS share
FROM (
    SELECT player_id, deck AS to_deck,
        lag(deck) OVER (PARTITION BY player_id ORDER BY played_at, tournament_id) AS from_deck
    FROM dated_entries
)
WHERE from_deck IS NOT NULL
GROUP BY from_deck, to_deck
