-- uses: grade_figures
SELECT unidade_sigla, unidade_nome, n AS total_avaliacoes_pt, low_share AS perc_inadequado,
       top_share AS perc_excepcional,
       if(low_share >= 15, if(top_share >= 20, 'Polarizado', 'Problematico'),
                           if(top_share >= 20, 'Diferenciado', 'Conservador')) AS perfil,
       (list_unique(grades) = 1) IS TRUE AS nota_unica, n < 5 AS base_fragil
FROM grade_figures
WHERE side = 'PT' AND per = 'name'
