-- Tries every way to leave out up to two deliveries. Places 0 and -1 stand for leaving out none.
-- uses: owned_deliveries
WITH measured AS (
    SELECT unidade_sigla, id_entrega, ratio, complete::INT AS done,
           row_number() OVER unit AS place, count(*) OVER unit AS n,
           sum(ratio) OVER unit AS ratios, sum(complete::INT) OVER unit AS n_done
    FROM owned_deliveries
    WHERE in_cycle AND eligible
    WINDOW unit AS (PARTITION BY unidade_sigla)
), choices AS MATERIALIZED (
    SELECT unidade_sigla, n, ratios, n_done, place, 1 AS gone, ratio, done FROM measured
    UNION
    SELECT unidade_sigla, n, ratios, n_done, unnest([0, -1]), 0, 0, 0 FROM measured
), outcomes AS (
    SELECT a.unidade_sigla, a.n, a.n - a.gone - b.gone AS kept,
           (20000 * (a.n_done - a.done - b.done) + kept) // (2 * kept) / 100 AS rate,
           (a.ratios - a.ratio - b.ratio + 5000 * kept) // (10000 * kept) / 100 AS score
    FROM choices AS a JOIN choices AS b
      ON a.unidade_sigla IS NOT DISTINCT FROM b.unidade_sigla AND a.place < b.place
    WHERE a.n > a.gone + b.gone
), atypical AS (
    SELECT unidade_sigla AS sigla,
           first(id_entrega ORDER BY abs(ratio * n - ratios) DESC, id_entrega) AS id_entrega_atipica
    FROM measured GROUP BY ALL
)
SELECT unidade_sigla, n AS total_no_ciclo, min(rate) AS taxa_minima, max(rate) AS taxa_maxima,
       count(DISTINCT (rate >= 90, rate >= 70, rate >= 50)) > 1 AS taxa_fragil,
       min(score) AS score_minimo, max(score) AS score_maximo,
       count(DISTINCT (score >= 90, score >= 70, score >= 50)) > 1 AS score_fragil,
       id_entrega_atipica
FROM outcomes JOIN atypical ON unidade_sigla IS NOT DISTINCT FROM sigla
GROUP BY ALL
