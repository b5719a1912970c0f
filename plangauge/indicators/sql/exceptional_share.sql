-- uses: grade_figures
SELECT unidade_sigla, unidade_nome, n AS total_avaliacoes_pt, n_top AS qtd_excepcional,
       top_share AS perc_excepcional,
       CASE WHEN top_share >= 40 THEN 'Reconhecimento elevado'
            WHEN top_share >= 20 THEN 'Desempenho diferenciado'
            WHEN top_share >= 5 THEN 'Destaque pontual'
            ELSE 'Escala subutilizada' END AS nivel_reconhecimento
FROM grade_figures
WHERE side = 'PT' AND per = 'name'
