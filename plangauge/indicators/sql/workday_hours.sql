-- uses: worked_days, delivery_links
WITH plans AS (
    SELECT plan_id, unidade_id, unidade_sigla,
           if(left(unidade_sigla, 4) IN ('POS-', 'ESC-'), 6, 8) AS daily, count(*) AS days
    FROM worked_days
    WHERE year(worked_on) = 2025
    GROUP BY ALL
),
totals AS (
    SELECT unidade_id, unidade_sigla, id_entrega, daily, capacity,
           sum(daily * days * fraction) AS total
    FROM (SELECT *, sum(daily * days) OVER (PARTITION BY unidade_id) AS capacity FROM plans)
    JOIN delivery_links USING (plan_id)
    GROUP BY ALL
)
SELECT unidade_id, unidade_sigla, id_entrega, daily::DOUBLE AS horas_por_dia,
       round(total, 2)::DOUBLE AS horas_planejadas_entrega,
       capacity::DOUBLE AS total_horas_disponiveis_unidade,
       sign(total) * (((20000 * abs(total))::BIGINT + capacity) // (2 * capacity)) / 100
           AS proporcao_horas_perc,
       round(sum(total) OVER (PARTITION BY id_entrega), 2)::DOUBLE AS total_horas_entrega
FROM totals
