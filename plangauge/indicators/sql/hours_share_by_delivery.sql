-- uses: link_hours, described_deliveries
SELECT unidade_sigla, id_entrega, ifnull(title, 'N.I.') AS nome_entrega,
       round(total, 2)::DOUBLE AS horas_planejadas_entrega,
       capacity::DOUBLE AS total_horas_disponiveis_unidade,
       sign(total) * (((20000 * abs(total))::BIGINT + capacity) // (2 * capacity)) / 100
           AS proporcao_horas_perc
FROM (
    SELECT unidade_sigla, id_entrega, capacity, sum(allotted) AS total FROM link_hours GROUP BY ALL
)
LEFT JOIN described_deliveries USING (id_entrega)
