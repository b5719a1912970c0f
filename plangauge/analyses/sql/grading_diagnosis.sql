-- uses: grade_figures, grade_coherence
SELECT unidade_id, unidade_sigla, mean AS media_nota_pt, top_share AS perc_excepcional,
       gap AS diferenca_direcional,
       CASE WHEN mean >= 3.5 AND top_share >= 20 AND abs(gap) <= 1 THEN 'Excelencia genuina'
            WHEN mean >= 3.5 AND top_share >= 20 AND gap > 2 THEN 'Avaliacao por cordialidade'
            WHEN list_distinct(grades) = [3] AND abs(gap) <= 1 THEN 'Uso pro forma'
            WHEN mean >= 2.5 AND mean < 3.5 AND top_share < 20 AND abs(gap) <= 1
                THEN 'Desempenho consistente medio'
            WHEN mean < 2.5 AND top_share = 0 AND gap <= 1 THEN 'Problemas reconhecidos'
            ELSE 'Sem padrao' END AS diagnostico
FROM grade_figures
JOIN (SELECT unidade_id, diferenca_direcional AS gap FROM grade_coherence) USING (unidade_id)
WHERE side = 'PT'
