-- uses: named_plans, delivery_links, planning_cycles
WITH shares AS (
    SELECT place, ciclo, unidade_sigla, count(*) AS n, count(*) FILTER (people = 1) AS alone,
           (20000 * alone + n) // (2 * n) AS hundredths
    FROM (
        SELECT place, ciclo, unidade_sigla, id_entrega, count(DISTINCT id_servidor) AS people
        FROM named_plans
        JOIN delivery_links USING (plan_id)
        JOIN planning_cycles ON first_day <= closes AND last_day >= opens
        WHERE active AND id_servidor IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY place, ciclo, unidade_sigla
)
SELECT s.ciclo, s.unidade_sigla, s.n AS total_entregas, s.alone AS responsavel_unico,
       s.hundredths / 100 AS perc_responsavel_unico,
       (s.hundredths - earlier.hundredths) / 100 AS variacao_pp
FROM shares AS s
LEFT JOIN shares AS earlier
  ON earlier.unidade_sigla = s.unidade_sigla AND earlier.place = s.place - 1
