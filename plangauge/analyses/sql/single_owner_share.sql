-- uses: assignments
SELECT unidade_sigla, count(*) AS total_entregas, count(*) FILTER (people = 1) AS responsavel_unico,
       (20000 * responsavel_unico + total_entregas) // (2 * total_entregas) / 100
           AS perc_responsavel_unico
FROM (
    SELECT unidade_sigla, id_entrega, count(DISTINCT id_servidor) AS people
    FROM assignments GROUP BY ALL
)
GROUP BY unidade_sigla
