-- uses: owned_deliveries, planning_cycles
SELECT ciclo, unidade_sigla, count(*) AS total_no_ciclo,
       count(*) FILTER (complete) AS total_concluidas,
       (20000 * total_concluidas + total_no_ciclo) // (2 * total_no_ciclo) / 100
           AS taxa_cumprimento_perc
FROM owned_deliveries JOIN planning_cycles ON first_day <= closes AND last_day >= opens
WHERE eligible
GROUP BY ciclo, unidade_sigla
