-- uses: delivery_attainment
SELECT unidade_sigla, count(*) AS total_entregas, limiar,
       count(*) FILTER (trial = 'Parcialmente cumprida') AS total_parciais,
       count(*) FILTER (trial = 'Em andamento') AS total_em_andamento,
       count(*) FILTER (trial <> status_entrega) AS total_reclassificadas,
       (20000 * total_reclassificadas + count(*)) // (2 * count(*)) / 100 AS perc_reclassificadas
FROM (
    SELECT *,
           CASE WHEN status_entrega NOT IN ('Parcialmente cumprida', 'Em andamento')
                    THEN status_entrega
                WHEN taxa_atingimento_perc >= limiar THEN 'Parcialmente cumprida'
                ELSE 'Em andamento' END AS trial
    FROM delivery_attainment, (SELECT range::DOUBLE AS limiar FROM range(50, 100, 10))
)
GROUP BY unidade_sigla, limiar
