-- uses: described_deliveries
SELECT u.id AS unidade_id, u.sigla AS unidade_sigla,
       count(*) FILTER (u.id = p.unidade_id) AS como_dona,
       count(*) FILTER (u.id = executor) AS como_executora,
       count(*) FILTER (executor = p.unidade_id) AS em_ambos
FROM described_deliveries
JOIN planos_entregas AS p ON p.id = plano_entrega_id
JOIN unidades AS u ON u.id IN (p.unidade_id, executor)
WHERE delivery_active AND p.deleted_at IS NULL
  AND year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025
GROUP BY ALL
