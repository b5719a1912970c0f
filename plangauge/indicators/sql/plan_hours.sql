-- uses: worked_days
SELECT plan_id AS plano_trabalho_id, unidade_id, count(*) AS dias_uteis,
       6 * count(*) AS horas_planejadas
FROM worked_days
GROUP BY ALL
