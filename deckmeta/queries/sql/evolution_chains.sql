WITH RECURSIVE named AS (
    SELECT * FROM stage_cards WHERE name <> ''
), links AS (
    SELECT name, min(evolves_from) FILTER (evolves_from IN (SELECT name FROM named)) AS parent FROM named GROUP BY name
), rooted AS (
    SELECT name, name AS root_name, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.name, root_name, depth + 1 FROM links JOIN rooted ON links.parent = rooted.name
), families AS (
    SELECT root_name, count(DISTINCT (tournament_id, player_id)) FILTER (card IS NOT NULL) AS family_lists
    FROM rooted
    LEFT JOIN deck_contents ON card = name
    GROUP BY root_name
)
SELECT name, parent, root_name, depth, family_lists
FROM links
LEFT JOIN rooted USING (name)
LEFT JOIN families USING (root_name)
