-- Who gave which grade to whom, on the undeleted work plans of 2025.
-- uses: grade_scale, named_plans
SELECT avaliador_id, id_servidor, valor_nota
FROM avaliacoes AS e
JOIN grade_scale AS g ON g.id = e.tipo_avaliacao_nota_id
JOIN planos_trabalhos_consolidacoes AS c ON c.id = e.plano_trabalho_consolidacao_id
JOIN named_plans ON plan_id = c.plano_trabalho_id
WHERE e.deleted_at IS NULL AND active AND in_period
  AND avaliador_id IS NOT NULL AND id_servidor IS NOT NULL AND valor_nota IS NOT NULL
