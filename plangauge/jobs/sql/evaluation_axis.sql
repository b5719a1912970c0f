-- uses: grade_scale, plan_grades
SELECT 'notas_da_escala' AS verificacao, count(DISTINCT valor_nota) AS valor, valor = 5 AS ok
FROM grade_scale
UNION ALL
SELECT 'avaliacoes_pt', count(plano_trabalho_consolidacao_id) AS n, n > 0
FROM avaliacoes WHERE deleted_at IS NULL
UNION ALL
SELECT 'avaliacoes_pe', count(plano_entrega_id) AS n, n > 0 FROM avaliacoes WHERE deleted_at IS NULL
UNION ALL
SELECT 'avaliacoes_pt_no_periodo', count(*), count(*) > 0 FROM plan_grades WHERE side = 'PT'
UNION ALL
SELECT 'avaliacoes_sem_nota', count(*), count(*) = 0
FROM plan_grades WHERE side = 'PT' AND grade IS NULL
