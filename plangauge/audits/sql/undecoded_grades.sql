-- uses: plan_grades
SELECT unidade_sigla, unidade_nome, id_nota, nota, count(*) AS qtd_avaliacoes, total_avaliacoes_pt
FROM (
    SELECT *, count(*) OVER (PARTITION BY unidade_sigla, unidade_nome) AS total_avaliacoes_pt
    FROM plan_grades WHERE side = 'PT'
)
JOIN tipos_avaliacoes_notas ON id = id_nota
WHERE grade IS NULL
GROUP BY ALL
