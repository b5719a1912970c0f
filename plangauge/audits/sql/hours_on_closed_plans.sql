-- uses: link_hours, described_deliveries
SELECT unidade_sigla, entregas_encerradas, round(total, 2)::DOUBLE AS horas_alocadas,
       round(part, 2)::DOUBLE AS horas_encerradas,
       sign(part) * sign(total)
           * ((200000000 * abs(part) + 10000 * abs(total))::HUGEINT
              // nullif(20000 * abs(total), 0)::HUGEINT) / 100 AS perc_encerradas
FROM (
    SELECT unidade_sigla,
           count(DISTINCT id_entrega) FILTER (year(p.data_fim) < 2025) AS entregas_encerradas,
           sum(allotted) AS total, ifnull(sum(allotted) FILTER (year(p.data_fim) < 2025), 0) AS part
    FROM link_hours
    LEFT JOIN described_deliveries USING (id_entrega)
    LEFT JOIN planos_entregas AS p ON p.id = plano_entrega_id
    GROUP BY ALL
)
