-- uses: grade_figures
SELECT unidade_sigla, unidade_nome, n AS total_avaliacoes_pt, mean AS media_nota_pt,
       low_share AS perc_inadequado, top_share AS perc_excepcional
FROM grade_figures
WHERE side = 'PT' AND per = 'name'
