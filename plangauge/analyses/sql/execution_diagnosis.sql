-- uses: cycle_figures
SELECT unidade_sigla, n AS total_no_ciclo, rate AS taxa_cumprimento_perc,
       score AS score_atingimento_perc,
       CASE WHEN rate >= 90 AND score > 110 THEN 'Metas subestimadas'
            WHEN rate >= 90 AND score >= 90 THEN 'Execucao consistente'
            WHEN rate < 50 AND score >= 70 THEN 'Execucao parcial generalizada'
            WHEN rate < 50 AND score < 50 THEN 'Subexecucao real'
            WHEN rate >= 50 AND rate < 70 AND score >= 90 THEN 'Distribuicao bimodal'
            ELSE 'Sem padrao' END AS diagnostico
FROM cycle_figures
WHERE n > 0
