SELECT DISTINCT ON (url) url, fetch_id, fetched_at, html
FROM site_pages
WHERE html IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC
