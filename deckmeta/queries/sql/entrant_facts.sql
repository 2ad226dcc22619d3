SELECT tournament_id, player_id, min(place) FILTER (place > 0) AS final_placing, min(player_country) AS country
FROM (
    SELECT *, try_cast(regexp_extract(player_placing, '^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS place
    FROM entrants
)
GROUP BY ALL
