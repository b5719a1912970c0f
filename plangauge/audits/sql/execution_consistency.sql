-- uses: owned_deliveries, cycle_figures
SELECT d.unidade_sigla, ifnull(n, 0) AS ciclo_i02, ifnull(n, 0) AS ciclo_i04,
       ifnull(n_due, 0) AS vence_i02, linhas_i03, rate AS taxa_cumprimento_perc,
       score AS score_atingimento_perc, true AS ciclo_confere, score >= rate AS score_confere,
       vence_i02 = linhas_i03 AS prazo_confere
FROM (
    SELECT unidade_sigla, count(*) FILTER (due) AS linhas_i03
    FROM owned_deliveries WHERE eligible AND (due OR in_cycle) GROUP BY ALL
) AS d
LEFT JOIN cycle_figures AS c ON c.unidade_sigla IS NOT DISTINCT FROM d.unidade_sigla
