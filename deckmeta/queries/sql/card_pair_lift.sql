WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY card) AS lists FROM deck_contents
)
SELECT a.card AS card_a, b.card AS card_b, count(*) AS lists_both, a.lists AS lists_a, b.lists AS lists_b,
    count(*) * (SELECT count(DISTINCT (tournament_id, player_id)) FROM deck_contents) / (a.lists * b.lists) AS lift
FROM held a
JOIN held b USING (tournament_id, player_id)
WHERE a.card < b.card
GROUP BY a.card, b.card, a.lists, b.lists
HAVING count(*) >= 5
