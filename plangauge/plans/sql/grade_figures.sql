-- Grade figures of each side per unit id, per sigla, and per sigla and name.
-- uses: plan_grades
SELECT side, unidade_id, unidade_sigla, unidade_nome,
       CASE grouping(unidade_id, unidade_nome) WHEN 0 THEN 'id' WHEN 2 THEN 'name' ELSE 'sigla' END
           AS per,
       count(*) AS n, list(grade) FILTER (grade IS NOT NULL) AS grades,
       (200 * sum(grade) + count(grade)) // nullif(2 * count(grade), 0) / 100 AS mean,
       count(*) FILTER (grade = 2) AS n_low, (20000 * n_low + n) // (2 * n) / 100 AS low_share,
       count(*) FILTER (grade = 5) AS n_top, (20000 * n_top + n) // (2 * n) / 100 AS top_share
FROM plan_grades
GROUP BY side, unidade_sigla, ROLLUP (unidade_nome, unidade_id)
