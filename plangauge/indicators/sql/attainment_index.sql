-- uses: cycle_figures
SELECT unidade_sigla, unidade_nome, n AS total_no_ciclo, score AS score_atingimento_perc,
       CASE WHEN score >= 90 THEN 'A - Alto desempenho'
            WHEN score >= 70 THEN 'B - Bom desempenho'
            WHEN score >= 50 THEN 'C - Desempenho intermediario'
            ELSE 'D - Baixo desempenho' END AS grupo_performance
FROM cycle_figures
