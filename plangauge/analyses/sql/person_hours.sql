-- uses: year_hours, delivery_links
SELECT unidade_sigla, id_servidor, n AS qtd_entregas, own_hours::BIGINT AS horas_disponiveis,
       round(total, 2)::DOUBLE AS horas_alocadas,
       sign(total) * (((20000 * abs(total))::BIGINT + own_hours) // (2 * own_hours)) / 100
           AS perc_alocado,
       sign(total) * (((10000 * abs(total))::BIGINT + 50 * n) // nullif(100 * n, 0)) / 100
           AS horas_por_entrega
FROM (
    SELECT unidade_sigla, id_servidor, own_hours, count(DISTINCT id_entrega) AS n,
           sum(available * ifnull(fraction, 0)) AS total
    FROM (
        SELECT *, sum(available) OVER (PARTITION BY unidade_sigla, id_servidor) AS own_hours
        FROM year_hours WHERE id_servidor IS NOT NULL
    )
    LEFT JOIN delivery_links USING (plan_id)
    GROUP BY ALL
)
