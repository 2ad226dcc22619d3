WITH judged AS (
    SELECT url, fetch_id, length(html) AS chars,
        html IS NOT NULL AND row_number() OVER newest_first = 1 AS is_current,
        is_current OR html IS NOT NULL AND starts_with(url, '/tournaments/completed?') AS is_kept
    FROM site_pages
    WINDOW newest_first AS (PARTITION BY url ORDER BY html IS NULL, fetched_at DESC, fetch_id DESC)
)
SELECT url,
    max(fetch_id) FILTER (is_current) AS current_fetch_id,
    count(*) FILTER (is_kept) AS kept_fetches,
    coalesce(sum(chars) FILTER (is_kept), 0)::BIGINT AS kept_chars,
    count(chars) FILTER (NOT is_kept) AS replaced_fetches,
    count(*) FILTER (chars IS NULL) AS failed_fetches,
    coalesce(sum(chars) FILTER (NOT is_kept), 0)::BIGINT AS freed_chars
FROM judged
GROUP BY url
