-- uses: worked_days, delivery_links, described_deliveries
SELECT ifnull(u.sigla, 'N.I.') AS unidade_sigla, ifnull(u.nome, 'N.I.') AS unidade_nome,
       id_entrega, ifnull(title, 'N.I.') AS nome_entrega,
       p.id AS id_plano_entrega, p.data_inicio::DATE AS inicio_vigencia_plano_entrega,
       p.data_fim::DATE AS fim_vigencia_plano_entrega,
       round(sum(8 * fraction), 2)::DOUBLE AS total_horas_planejadas_entrega
FROM worked_days AS w
JOIN (FROM delivery_links WHERE link_active) USING (plan_id)
LEFT JOIN (FROM described_deliveries WHERE delivery_active) USING (id_entrega)
LEFT JOIN planos_entregas AS p ON p.id = plano_entrega_id AND p.deleted_at IS NULL
LEFT JOIN unidades AS u ON u.id = w.unidade_id AND u.deleted_at IS NULL
WHERE year(worked_on) = 2025
GROUP BY ALL
