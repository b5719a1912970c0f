WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT ifnull(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang,
               unnest([array_to_string(words[i + 1 : i + size], ' ')
                       FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM pieces, (VALUES (1), (2), (3)) AS sizes(size)
    )
    GROUP BY ALL HAVING count(*) >= 10
), cuts AS (
    SELECT *, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1 :], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts))
), nested AS (
    SELECT lang, unnest([head, rest]) AS phrase, f FROM cuts
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, one.f AS l, other.f AS r,
           (1000000::HUGEINT * c.f * c.f // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM cuts AS c
    JOIN counts AS one ON one.lang = c.lang AND one.phrase = c.head
    JOIN counts AS other ON other.lang = c.lang AND other.phrase = c.rest
    ANTI JOIN nested ON nested.lang = c.lang AND nested.phrase = c.phrase AND 2 * nested.f >= c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) USING (lang)
QUALIFY rank <= 2000
