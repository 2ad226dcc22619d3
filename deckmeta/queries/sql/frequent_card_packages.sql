WITH RECURSIVE card_sets AS (
    SELECT held, count(*) AS weight
    FROM (SELECT list(card) AS held FROM deck_contents GROUP BY tournament_id, player_id)
    GROUP BY held
), subsets AS (
    SELECT []::VARCHAR[] AS cards, list_sort(held) AS rest, sum(weight)::BIGINT AS weight FROM card_sets GROUP BY ALL
    UNION ALL
    SELECT list_append(cards, rest[taken]), rest[taken + 1:], weight
    FROM (SELECT *, generate_subscripts(rest, 1) AS taken FROM subsets WHERE len(cards) < 5)
)
SELECT cards, len(cards)::INTEGER AS package_size, sum(weight)::BIGINT AS lists,
    sum(weight) / (SELECT sum(weight) FROM card_sets) AS support
FROM subsets
WHERE len(cards) >= 3
GROUP BY cards
HAVING sum(weight) >= 5 AND 100 * sum(weight) >= (SELECT sum(weight) FROM card_sets)
