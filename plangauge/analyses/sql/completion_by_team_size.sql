-- uses: owned_deliveries, assignments
SELECT ['0 servidores', '1 servidor', '2 servidores', '3 servidores', '4+ servidores']
           [least(people, 4) + 1] AS tamanho_grupo_responsavel,
       count(*) AS total_entregas, count(*) FILTER (complete) AS total_concluidas,
       (20000 * total_concluidas + total_entregas) // (2 * total_entregas) / 100
           AS taxa_cumprimento_perc
FROM (
    SELECT id_entrega, complete, count(DISTINCT id_servidor) AS people
    FROM owned_deliveries LEFT JOIN assignments USING (id_entrega)
    WHERE in_cycle AND eligible
    GROUP BY ALL
)
GROUP BY tamanho_grupo_responsavel
