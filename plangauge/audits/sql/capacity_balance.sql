-- uses: year_hours, delivery_links
SELECT unidade_sigla, capacity::BIGINT AS horas_disponiveis,
       round(total, 2)::DOUBLE AS horas_alocadas,
       sign(total) * (((20000 * abs(total))::BIGINT + capacity) // (2 * capacity)) / 100
           AS perc_alocado,
       CASE WHEN perc_alocado > 100 THEN 'Acima da capacidade'
            WHEN perc_alocado < 40 THEN 'Baixa alocacao' ELSE 'Regular' END AS situacao
FROM (
    SELECT unidade_sigla, capacity, sum(available * ifnull(fraction, 0)) AS total
    FROM year_hours LEFT JOIN delivery_links USING (plan_id)
    GROUP BY ALL
)
