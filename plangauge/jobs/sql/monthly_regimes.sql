-- Both regime shares for each month.
-- uses: calendar_months, staffed_plans
SELECT periodo, indicador, unidade_sigla,
       if(unidade_sigla IS NULL, NULL, least_name) AS unidade_nome, modalidade AS item,
       (20000 * n + sum(n) OVER unit) // (2 * sum(n) OVER unit) / 100 AS valor
FROM (
    SELECT periodo, unidade_sigla, modalidade, min(unidade_nome) AS least_name,
           if(grouping(unidade_sigla) = 1, 'i01_regime_share', 'i01_regime_share_unit')
               AS indicador,
           count(DISTINCT id_servidor) AS n
    FROM staffed_plans JOIN calendar_months ON first_day <= closes AND last_day >= opens
    GROUP BY periodo, modalidade, ROLLUP (unidade_sigla)
)
WINDOW unit AS (PARTITION BY periodo, unidade_sigla)
