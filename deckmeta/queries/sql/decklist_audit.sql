WITH examined AS (
    SELECT tournament_id, player_id, sum(card_count)::BIGINT AS total_cards,
        (count(*) - count(full_url))::INTEGER AS unknown_urls,
        coalesce(list(DISTINCT evolves_from) FILTER (evolves_from <> ''), []) AS parents
    FROM distinct_lines
    LEFT JOIN stage_cards ON card_url = full_url
    GROUP BY tournament_id, player_id
), held AS (
    SELECT tournament_id, player_id, list(card) AS names, list(card ORDER BY card) FILTER (copies > 2) AS too_many
    FROM deck_contents
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT tournament_id, player_id, total_cards, unknown_urls, coalesce(too_many, []) AS over_limit,
        list_sort([parent FOR parent IN parents IF NOT list_contains(coalesce(names, []), parent)]) AS missing_parents
    FROM examined
    LEFT JOIN held USING (tournament_id, player_id)
)
WHERE total_cards <> 20 OR unknown_urls > 0 OR len(over_limit) > 0 OR len(missing_parents) > 0
