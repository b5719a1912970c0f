-- uses: staffed_plans
SELECT * EXCLUDE (n), n AS total_servidores,
       (20000 * n + sum(n) OVER unit) // (2 * sum(n) OVER unit) / 100 AS proporcao_na_unidade_perc
FROM (
    SELECT unidade_sigla, min(unidade_nome) AS unidade_nome, modalidade,
           count(DISTINCT id_servidor) AS n
    FROM staffed_plans GROUP BY ALL
)
WINDOW unit AS (PARTITION BY unidade_sigla)
