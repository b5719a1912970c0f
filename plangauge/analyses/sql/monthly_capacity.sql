-- uses: worked_days, delivery_links
SELECT date_trunc('month', worked_on)::DATE AS mes, unidade_sigla,
       count(DISTINCT id_servidor) AS total_servidores,
       8 * count(DISTINCT (plan_id, worked_on)) AS horas_disponiveis,
       round(sum(8 * ifnull(fraction, 0)), 2)::DOUBLE AS horas_alocadas
FROM worked_days LEFT JOIN delivery_links USING (plan_id)
WHERE year(worked_on) = 2025
GROUP BY ALL
