-- uses: worked_days, delivery_links, described_deliveries
SELECT unidade_sigla, unidade_nome, id_entrega, ifnull(title, 'N.I.') AS nome_entrega,
       p.id AS id_plano_entrega, p.data_inicio::DATE AS inicio_vigencia_plano_entrega,
       p.data_fim::DATE AS fim_vigencia_plano_entrega,
       round(sum(8 * fraction), 2)::DOUBLE AS total_horas_planejadas_entrega
FROM worked_days
JOIN delivery_links USING (plan_id)
LEFT JOIN described_deliveries USING (id_entrega)
LEFT JOIN planos_entregas AS p ON p.id = plano_entrega_id
WHERE worked_on BETWEEN '2025-04-01' AND '2026-06-30' AND NOT movable
GROUP BY ALL
