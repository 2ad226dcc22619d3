-- What queries.repeated_passages returns, in DuckDB's dialect, from the words themselves instead of hashes.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word, len(words) AS n_words FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, position + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS begins FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256,
    (count(*) FILTER (begins))::INT AS n_spans
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
