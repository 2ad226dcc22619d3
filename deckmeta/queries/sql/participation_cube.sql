SELECT grouping(month_start, organizer, country)::INTEGER AS rolled_up, month_start, organizer, country,
    count(*) AS entries, count(DISTINCT player_id) AS players, count(DISTINCT tournament_id) AS tournament_count
FROM entrant_facts
JOIN tournament_facts USING (tournament_id)
GROUP BY CUBE (month_start, organizer, country)
HAVING count(*) > 0
