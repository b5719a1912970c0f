-- uses: assignments
SELECT * EXCLUDE (n, mean), n AS qtd_entregas_por_servidor,
       mean AS media_entregas_por_servidor_unidade,
       CASE sign(n - mean) WHEN 1 THEN 'Acima da media' WHEN -1 THEN 'Abaixo da media'
            ELSE 'Na media' END AS posicao_relativa_media
FROM (
    SELECT *,
           (200 * sum(n) OVER unit + count(*) OVER unit) // (2 * count(*) OVER unit) / 100 AS mean
    FROM (
        SELECT unidade_sigla, min(unidade_nome) AS unidade_nome, id_servidor, nome_servidor,
               count(DISTINCT id_entrega) AS n
        FROM assignments GROUP BY ALL
    )
    WINDOW unit AS (PARTITION BY unidade_sigla)
)
