SELECT own.week_start, own.deck, own.entries, own.share,
    sum(if(past.deck = own.deck, past.share, 0)) FILTER (past.week_start = own.week_start - 7) AS previous_share,
    sum(past.entries) FILTER (past.deck = own.deck) / sum(past.entries) AS share_4w
FROM weekly_shares own
JOIN weekly_shares past ON past.week_start BETWEEN own.week_start - 21 AND own.week_start
GROUP BY own.week_start, own.deck, own.entries, own.share
