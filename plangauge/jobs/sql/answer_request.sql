-- Deliveries per person at the head office, January to April 2025.
-- uses: assignments
SELECT * EXCLUDE (n, mean), n AS qtd_entregas_por_servidor,
       mean AS media_entregas_por_servidor_unidade,
       CASE sign(n - mean) WHEN 1 THEN 'Acima da media' WHEN -1 THEN 'Abaixo da media'
            ELSE 'Na media' END AS posicao_relativa_media
FROM (
    SELECT *, (200 * sum(n) OVER () + count(*) OVER ()) // (2 * count(*) OVER ()) / 100 AS mean
    FROM (
        SELECT unidade_sigla, min(unidade_nome) AS unidade_nome, id_servidor, nome_servidor,
               count(DISTINCT id_entrega) AS n
        FROM assignments
        WHERE unidade_sigla = 'CENTRAL' AND first_day <= '2025-04-30'
        GROUP BY ALL
    )
)
