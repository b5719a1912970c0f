-- uses: plan_grades
SELECT unidade_sigla, unidade_nome, count(*) AS total_avaliacoes_pt,
       (200 * sum(grade) + count(grade)) // nullif(2 * count(grade), 0) / 100 AS media_nota_pt,
       min(grade) AS nota_minima, max(grade) AS nota_maxima,
       count(*) FILTER (grade = 1) AS qtd_nota_1, count(*) FILTER (grade = 2) AS qtd_nota_2,
       count(*) FILTER (grade = 3) AS qtd_nota_3, count(*) FILTER (grade = 4) AS qtd_nota_4,
       count(*) FILTER (grade = 5) AS qtd_nota_5,
       CASE WHEN media_nota_pt >= 4.5 THEN 'Excepcional'
            WHEN media_nota_pt >= 3.5 THEN 'Alto desempenho'
            WHEN media_nota_pt >= 2.5 THEN 'Adequado'
            WHEN media_nota_pt >= 1.5 THEN 'Inadequado'
            ELSE 'Nao executado' END AS faixa_desempenho
FROM plan_grades
WHERE side = 'PT'
GROUP BY unidade_sigla, unidade_nome
