-- uses: staffed_plans
SELECT modalidade, n AS total_servidores,
       (20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) / 100 AS proporcao_perc
FROM (
    SELECT modalidade, count(*) AS n
    FROM (SELECT DISTINCT ON (id_servidor) * FROM staffed_plans ORDER BY data_inicio DESC, plan_id)
    GROUP BY ALL
)
