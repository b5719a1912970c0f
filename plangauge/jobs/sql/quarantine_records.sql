WITH plan_defects AS (
    SELECT tabela, id, unidade_id,
           unnest([
               if(unidade_id IN (SELECT id FROM unidades), NULL, 'unidade'),
               if(data_inicio::DATE <= data_fim::DATE, NULL, 'vigencia'),
               if(tabela = 'planos_entregas' OR usuario_id IN (SELECT id FROM usuarios),
                  NULL, 'servidor')
           ]) AS motivo
    FROM (
        SELECT 'planos_entregas' AS tabela, * FROM planos_entregas
        UNION ALL BY NAME
        SELECT 'planos_trabalhos' AS tabela, * FROM planos_trabalhos
    )
    WHERE deleted_at IS NULL
), clean_plans AS (
    SELECT tabela, id FROM plan_defects GROUP BY ALL HAVING count(motivo) = 0
), delivery_defects AS (
    SELECT 'planos_entregas_entregas' AS tabela, d.id, p.unidade_id,
           unnest([
               if(p.id IN (SELECT c.id FROM clean_plans AS c WHERE c.tabela = 'planos_entregas'),
                  NULL, 'plano'),
               if(progresso_esperado > 0, NULL, 'meta'),
               if(trim(concat(descricao, descricao_entrega), ' ') <> '', NULL, 'nome')
           ]) AS motivo
    FROM planos_entregas_entregas AS d LEFT JOIN planos_entregas AS p ON p.id = plano_entrega_id
    WHERE d.deleted_at IS NULL
), clean_deliveries AS (
    SELECT id FROM delivery_defects GROUP BY ALL HAVING count(motivo) = 0
), link_defects AS (
    SELECT 'planos_trabalhos_entregas' AS tabela, l.id, p.unidade_id,
           unnest([
               if(p.id IN (SELECT c.id FROM clean_plans AS c WHERE c.tabela = 'planos_trabalhos'),
                  NULL, 'plano'),
               if(plano_entrega_entrega_id IN (FROM clean_deliveries), NULL, 'entrega'),
               if(forca_trabalho BETWEEN 0.01 AND 100, NULL, 'forca')
           ]) AS motivo
    FROM planos_trabalhos_entregas AS l LEFT JOIN planos_trabalhos AS p ON p.id = plano_trabalho_id
    WHERE l.deleted_at IS NULL
)
SELECT tabela, id, motivo, unidade_id
FROM (FROM plan_defects UNION ALL FROM delivery_defects UNION ALL FROM link_defects)
WHERE motivo IS NOT NULL
