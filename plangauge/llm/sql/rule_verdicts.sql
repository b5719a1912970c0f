-- Statistics of each text, and the lines that over 10 and over 1% of its source's texts have.
-- uses: document_words
WITH lines AS (
    SELECT doc_id, source, md5(text) AS copy, line,
           regexp_extract_all(translate(lower(line), '123456789', '000000000'),
                              '[^\x20\x09-\x0D]+') AS plain
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM document_words)
    WHERE len(plain) > 0
),
host_sizes AS (SELECT source, count(DISTINCT text) AS size FROM document_words GROUP BY source),
counted AS (
    SELECT lines.*, size, count(DISTINCT copy) OVER (PARTITION BY lines.source, plain) AS holders
    FROM lines
    JOIN host_sizes ON lines.source IS NOT DISTINCT FROM host_sizes.source
),
line_totals AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (holders > 10 AND 100 * holders > size) AS frequent_lines,
           sum(len(plain)) FILTER (holders > 10 AND 100 * holders > size) AS frequent_words
    FROM counted
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM document_words)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeat_totals AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates, 0) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           coalesce(frequent_words, 0)::BIGINT AS n_removed_words,
           coalesce(frequent_lines, 0) AS n_removed_lines
    FROM document_words
    LEFT JOIN line_totals USING (doc_id)
    LEFT JOIN repeat_totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept,
       n_removed_words, n_removed_lines
FROM measured
