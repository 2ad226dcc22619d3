SELECT month_start, own.deck, own.share,
    sum(other.share * coalesce((match_win + 1) / (total_match + 2), 0.5)) AS expected_win_rate
FROM monthly_shares own
JOIN monthly_shares other USING (month_start)
LEFT JOIN matchup_matrix ON deck1 = own.deck AND deck2 = other.deck
GROUP BY month_start, own.deck, own.share
