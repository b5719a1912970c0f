-- Undeleted deliveries of undeleted plans whose unit exists.
-- uses: described_deliveries
SELECT d.*, owner.sigla AS unidade_sigla, owner.nome AS owner_name,
       p.data_inicio::DATE AS first_day, p.data_fim::DATE AS last_day,
       year(first_day) <= 2025 AND year(last_day) >= 2025 AS in_cycle
FROM described_deliveries AS d, planos_entregas AS p, unidades AS owner
WHERE d.plano_entrega_id = p.id AND p.unidade_id = owner.id
  AND delivery_active AND p.deleted_at IS NULL
