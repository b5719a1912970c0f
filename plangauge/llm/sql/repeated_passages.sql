-- Words inside a window of 50 that a document with a smaller id also has.
-- uses: document_words
WITH places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM document_words
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM places
),
judged AS (
    SELECT doc_id, word, place,
           place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM document_words
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
