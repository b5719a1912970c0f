-- uses: staffed_plans
SELECT modalidade, n AS total_servidores, everyone AS total_distintos,
       (20000 * n + everyone) // (2 * everyone) / 100 AS proporcao_perc
FROM (SELECT modalidade, count(DISTINCT id_servidor) AS n FROM staffed_plans GROUP BY ALL),
     (SELECT count(DISTINCT id_servidor) AS everyone FROM staffed_plans)
