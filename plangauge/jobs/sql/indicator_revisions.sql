-- uses: compare_periods, periods_at_closing
WITH figures AS (
    SELECT * REPLACE (
        if(indicador[:3] IN ('i07', 'i09', 'i10', 'i11'), unidade_nome, NULL) AS unidade_nome
    )
    FROM (SELECT 1 AS edition, * FROM periods_at_closing UNION ALL SELECT 2, * FROM compare_periods)
)
SELECT 2 AS edicao, periodo, indicador, unidade_sigla, unidade_nome, item,
       CASE WHEN min(edition) = 2 THEN 'Incluido' WHEN max(edition) = 1 THEN 'Retirado'
            ELSE 'Alterado' END AS mudanca,
       max(valor) FILTER (edition = 1) AS valor_anterior, max(valor) FILTER (edition = 2) AS valor,
       max(classe) FILTER (edition = 1) AS classe_anterior,
       max(classe) FILTER (edition = 2) AS classe
FROM figures
GROUP BY periodo, indicador, unidade_sigla, unidade_nome, item
HAVING count(DISTINCT (figures.valor, figures.classe)) = count(*)
