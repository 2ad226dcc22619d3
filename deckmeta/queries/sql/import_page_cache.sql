WITH keyed AS (
    SELECT *, replace('cache' || regexp_replace(url, '[^/\p{L}\p{N}]', '', 'g') || '.html', '/nul/', '/_nul_/')
        AS cache_key
    FROM upsert_page_store
), files AS (
    SELECT cache_key, count(*) AS urls_sharing, first(html ORDER BY fetched_at, fetch_id) AS cached
    FROM keyed
    GROUP BY ALL
)
SELECT url, cache_key, urls_sharing, length(cached) AS html_chars, cached <> html AS is_shadowed
FROM keyed
JOIN files USING (cache_key)
