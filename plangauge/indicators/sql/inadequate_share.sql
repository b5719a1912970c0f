-- uses: grade_figures
SELECT unidade_sigla, unidade_nome, n AS total_avaliacoes_pt, n_low AS qtd_inadequado,
       low_share AS perc_inadequado,
       CASE WHEN low_share >= 30 THEN 'Atencao critica'
            WHEN low_share >= 15 THEN 'Atencao moderada'
            WHEN low_share >= 5 THEN 'Observacao'
            ELSE 'Baixa prevalencia' END AS nivel_alerta
FROM grade_figures
WHERE side = 'PT' AND per = 'name'
