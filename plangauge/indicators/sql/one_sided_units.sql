-- uses: plan_grades
SELECT unidade_id, unidade_sigla, unidade_nome, min(side) AS lado_avaliado,
       count(*) AS total_avaliacoes
FROM plan_grades
WHERE unidade_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 1
