-- uses: assignments
SELECT unidade_sigla, min(least_name) AS unidade_nome,
       CASE WHEN people = 1 THEN '1 servidor'
            WHEN people = 2 THEN '2 servidores'
            WHEN people = 3 THEN '3 servidores'
            ELSE '4+ servidores' END AS tamanho_grupo_responsavel,
       count(*) AS total_entregas_na_categoria
FROM (
    SELECT unidade_sigla, id_entrega, min(unidade_nome) AS least_name,
           count(DISTINCT id_servidor) AS people
    FROM assignments GROUP BY ALL
)
GROUP BY ALL
