-- Undeleted evaluations of the undeleted work plans (PT) and delivery plans (PE) of 2025.
-- uses: grade_scale
SELECT p.side, p.unidade_id, p.data_inicio::DATE AS first_day, p.data_fim::DATE AS last_day,
       ifnull(u.sigla, 'N.I.') AS unidade_sigla, ifnull(u.nome, 'N.I.') AS unidade_nome,
       g.id AS id_nota, g.valor_nota AS grade
FROM (
    SELECT 'PT' AS side, plano_trabalho_consolidacao_id AS graded, * FROM avaliacoes
    UNION ALL
    SELECT 'PE', plano_entrega_id, * FROM avaliacoes
) AS e
JOIN (
    SELECT 'PT' AS side, c.id AS graded, unidade_id, data_inicio, data_fim, w.deleted_at
    FROM planos_trabalhos AS w, planos_trabalhos_consolidacoes AS c
    WHERE c.plano_trabalho_id = w.id
    UNION ALL
    SELECT 'PE', id, unidade_id, data_inicio, data_fim, deleted_at FROM planos_entregas
) AS p USING (side, graded)
JOIN grade_scale AS g ON g.id = e.tipo_avaliacao_nota_id
LEFT JOIN unidades AS u ON u.id = p.unidade_id
WHERE e.deleted_at IS NULL AND p.deleted_at IS NULL
  AND year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025
