-- uses: worked_days
SELECT id_servidor, count(DISTINCT plan_id) AS total_planos, count(*) AS dias_somados,
       count(DISTINCT worked_on) AS dias_distintos,
       8 * (dias_somados - dias_distintos) AS horas_duplicadas
FROM worked_days
WHERE year(worked_on) = 2025 AND id_servidor IS NOT NULL
GROUP BY id_servidor
HAVING horas_duplicadas > 0
