-- uses: staffed_plans
SELECT modalidade_origem, modalidade AS modalidade_destino, count(*) AS total_mudancas,
       count(DISTINCT id_servidor) AS total_servidores
FROM (
    SELECT *, lag(modalidade) OVER (PARTITION BY id_servidor ORDER BY data_inicio, plan_id)
                  AS modalidade_origem
    FROM staffed_plans
)
WHERE modalidade_origem <> modalidade
GROUP BY ALL
