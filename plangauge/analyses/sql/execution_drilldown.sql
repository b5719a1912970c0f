-- uses: owned_deliveries, cycle_figures
SELECT id_entrega, d.unidade_sigla, attained AS taxa_atingimento_perc,
       rate AS taxa_cumprimento_perc, score AS score_atingimento_perc,
       CASE WHEN rate < 50 AND attained < 100 THEN 'Nao cumprida'
            WHEN rate >= 90 AND score > 110 AND attained > 100 THEN 'Rever meta' END AS motivo
FROM owned_deliveries AS d
JOIN cycle_figures AS c ON c.unidade_sigla IS NOT DISTINCT FROM d.unidade_sigla
WHERE eligible AND due AND motivo IS NOT NULL
