WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY deck, card, copies) AS same_copies
    FROM deck_contents
    JOIN named_entries USING (tournament_id, player_id)
), sizes AS (
    SELECT deck, count(DISTINCT (tournament_id, player_id)) AS all_lists FROM named GROUP BY ALL
)
SELECT deck, card, count(*) AS lists, count(*) / all_lists AS inclusion_rate,
    first(copies ORDER BY same_copies DESC, copies) AS usual_copies, 10 * count(*) >= 9 * all_lists AS is_core
FROM named
JOIN sizes USING (deck)
GROUP BY deck, card, all_lists
