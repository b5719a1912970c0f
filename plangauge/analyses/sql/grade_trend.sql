-- uses: plan_grades
WITH halves AS (
    SELECT half, unidade_sigla, unidade_nome, count(*) AS n,
           (200 * sum(grade) + count(grade)) // nullif(2 * count(grade), 0) / 100 AS mean,
           (20000 * count(*) FILTER (grade = 2) + n) // (2 * n) / 100 AS low_share,
           (20000 * count(*) FILTER (grade = 5) + n) // (2 * n) / 100 AS top_share
    FROM plan_grades, (VALUES (1), (2)) AS both_halves (half)
    WHERE side = 'PT' AND if(half = 1, first_day <= '2025-06-30', last_day >= '2025-07-01')
    GROUP BY half, unidade_sigla, unidade_nome
)
SELECT unidade_sigla, unidade_nome, ifnull(s1.n, 0) AS total_s1, ifnull(s2.n, 0) AS total_s2,
       s1.mean AS media_s1, s2.mean AS media_s2,
       s1.low_share AS inadequado_s1, s2.low_share AS inadequado_s2,
       s1.top_share AS excepcional_s1, s2.top_share AS excepcional_s2,
       CASE WHEN s1.mean + s2.mean IS NULL THEN 'Sem comparacao'
            WHEN s2.top_share <= s1.top_share THEN 'Sem alta'
            WHEN s2.mean > s1.mean THEN 'Melhora genuina' ELSE 'Possivel leniencia' END AS leitura
FROM (FROM halves WHERE half = 1) AS s1
FULL JOIN (FROM halves WHERE half = 2) AS s2 USING (unidade_sigla, unidade_nome)
