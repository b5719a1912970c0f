-- Each sigla's grade figures of both sides in every cycle of 2025.
-- uses: year_cycles, plan_grades
SELECT periodo, side, unidade_sigla, count(*) AS n,
       (200 * sum(grade) + count(grade)) // nullif(2 * count(grade), 0) / 100 AS mean,
       (20000 * count(*) FILTER (grade = 2) + n) // (2 * n) / 100 AS low_share,
       (20000 * count(*) FILTER (grade = 5) + n) // (2 * n) / 100 AS top_share
FROM plan_grades JOIN year_cycles ON first_day <= closes AND last_day >= opens
GROUP BY periodo, side, unidade_sigla
