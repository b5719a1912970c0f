-- uses: cycle_figures
SELECT unidade_sigla, unidade_nome,
       if(unidade_sigla IS NULL, NULL, registered) AS total_cadastradas, n AS total_no_ciclo,
       n_due AS total_vence_no_periodo, due_share AS proporcao_vence_no_periodo_perc,
       n_complete AS total_concluidas, rate AS taxa_cumprimento_perc,
       CASE WHEN rate >= 90 THEN 'A - Alto desempenho'
            WHEN rate >= 70 THEN 'B - Bom desempenho'
            WHEN rate >= 50 THEN 'C - Desempenho intermediario'
            ELSE 'D - Baixo desempenho' END AS grupo_performance
FROM cycle_figures
