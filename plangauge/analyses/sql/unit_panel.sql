-- uses: regime_share_by_unit, cycle_figures, deliveries_per_person, grade_figures
SELECT unidade_sigla, modalidade AS regime_predominante,
       proporcao_na_unidade_perc AS regime_predominante_perc,
       rate AS taxa_cumprimento_perc, score AS score_atingimento_perc,
       media_entregas_por_servidor_unidade AS media_entregas,
       work.mean AS media_nota_pt, work.low_share AS perc_inadequado,
       work.top_share AS perc_excepcional, unit.mean AS media_nota_pe,
       round(work.mean - unit.mean, 2) AS diferenca_direcional
FROM (
    SELECT DISTINCT ON (unidade_sigla) * FROM regime_share_by_unit
    ORDER BY total_servidores DESC, modalidade
)
FULL JOIN (FROM cycle_figures WHERE n > 0) USING (unidade_sigla)
LEFT JOIN (SELECT DISTINCT ON (unidade_sigla) * FROM deliveries_per_person) USING (unidade_sigla)
LEFT JOIN (FROM grade_figures WHERE side = 'PT' AND per = 'sigla') AS work USING (unidade_sigla)
LEFT JOIN (FROM grade_figures WHERE side = 'PE' AND per = 'sigla') AS unit USING (unidade_sigla)
WHERE unidade_sigla <> 'N.I.'
