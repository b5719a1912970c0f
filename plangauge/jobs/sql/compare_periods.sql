-- uses: monthly_regimes, monthly_execution, monthly_workload, monthly_grades
SELECT periodo, indicador, unidade_sigla, unidade_nome, item, valor::DOUBLE AS valor, classe
FROM (
    FROM monthly_regimes
    UNION ALL BY NAME FROM monthly_execution
    UNION ALL BY NAME FROM monthly_workload
    UNION ALL BY NAME FROM monthly_grades
)
