-- uses: link_hours, described_deliveries
SELECT * EXCLUDE (total, capacity), round(total, 2)::DOUBLE AS horas_planejadas_entrega,
       capacity::DOUBLE AS total_horas_disponiveis_unidade,
       sign(total) * (((20000 * abs(total))::BIGINT + capacity) // (2 * capacity)) / 100
           AS proporcao_horas_perc
FROM (
    SELECT unidade_sigla, min(unidade_nome) AS unidade_nome, ifnull(title, 'N.I.') AS nome_entrega,
           min(ifnull(detail, 'N.I.')) AS descricao_entrega, sum(allotted) AS total, capacity
    FROM link_hours LEFT JOIN described_deliveries USING (id_entrega)
    GROUP BY ALL
)
