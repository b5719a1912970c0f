-- uses: staffed_plans
SELECT sigla AS unidade_sigla, regime AS modalidade, n AS total_servidores,
       (20000 * n + sum(n) OVER unit) // (2 * sum(n) OVER unit) / 100 AS proporcao_na_unidade_perc
FROM (
    SELECT sigla, regime, count(DISTINCT id_servidor) AS n
    FROM (
        SELECT id_servidor,
               min(unidade_sigla)
                   OVER (PARTITION BY lower(strip_accents(rtrim(unidade_sigla, ' ')))) AS sigla,
               min(modalidade)
                   OVER (PARTITION BY lower(strip_accents(rtrim(modalidade, ' ')))) AS regime
        FROM staffed_plans
    )
    GROUP BY ALL
)
WINDOW unit AS (PARTITION BY sigla)
