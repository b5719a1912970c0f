-- uses: link_hours, described_deliveries
SELECT unidade_sigla, unidade_nome, id_entrega, ifnull(title, 'N.I.') AS nome_entrega,
       p.id AS id_plano_entrega, p.data_inicio::DATE AS inicio_vigencia_plano_entrega,
       p.data_fim::DATE AS fim_vigencia_plano_entrega,
       round(sum(allotted), 2)::DOUBLE AS total_horas_planejadas_entrega
FROM link_hours
LEFT JOIN described_deliveries USING (id_entrega)
LEFT JOIN planos_entregas AS p ON p.id = plano_entrega_id
GROUP BY ALL
