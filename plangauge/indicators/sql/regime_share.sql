-- uses: staffed_plans
SELECT modalidade, n AS total_servidores,
       (20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) / 100 AS proporcao_perc
FROM (SELECT modalidade, count(DISTINCT id_servidor) AS n FROM staffed_plans GROUP BY ALL)
