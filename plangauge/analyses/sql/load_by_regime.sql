-- uses: staffed_plans, delivery_links
SELECT modalidade, count(*) AS total_servidores, count(*) FILTER (n = 0) AS sem_entregas,
       (200 * sum(n) + count(*)) // (2 * count(*)) / 100 AS media_entregas, max(n) AS max_entregas
FROM (
    SELECT modalidade, id_servidor, count(DISTINCT id_entrega) AS n
    FROM staffed_plans LEFT JOIN delivery_links USING (plan_id)
    GROUP BY ALL
)
GROUP BY modalidade
