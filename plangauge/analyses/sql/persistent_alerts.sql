-- uses: year_cycles, assignments, worked_days, execution_per_cycle, grades_per_cycle
WITH allocation AS (
    SELECT periodo, unidade_sigla, sum(ifnull(fraction, 0)) AS days,
           sign(days) * (((20000 * abs(days))::BIGINT + count(*)) // (2 * count(*))) / 100 AS used
    FROM worked_days
    JOIN year_cycles ON worked_on BETWEEN opens AND closes
    LEFT JOIN (SELECT plan_id, sum(fraction) AS fraction FROM delivery_links GROUP BY ALL)
        USING (plan_id)
    GROUP BY periodo, unidade_sigla
), teams AS (
    SELECT periodo, unidade_sigla, id_entrega, count(DISTINCT id_servidor) AS people
    FROM assignments JOIN year_cycles ON first_day <= closes AND last_day >= opens
    GROUP BY ALL
), raised (periodo, unidade_sigla, alerta, valor) AS (
    SELECT periodo, unidade_sigla, 'Baixo cumprimento', rate
    FROM execution_per_cycle WHERE rate < 50
    UNION ALL
    SELECT periodo, unidade_sigla, 'Metas ausentes', missing_share
    FROM execution_per_cycle WHERE missing_share > 20
    UNION ALL
    SELECT periodo, unidade_sigla, if(used > 100, 'Acima da capacidade', 'Baixa alocacao'), used
    FROM allocation WHERE used NOT BETWEEN 40 AND 100
    UNION ALL
    SELECT periodo, unidade_sigla, 'Responsavel unico',
           (20000 * count(*) FILTER (people = 1) + count(*)) // (2 * count(*)) / 100 AS alone
    FROM teams GROUP BY periodo, unidade_sigla HAVING alone >= 60
    UNION ALL
    SELECT periodo, unidade_sigla, 'Notas inadequadas', low_share
    FROM grades_per_cycle WHERE side = 'PT' AND low_share >= 15
)
SELECT unidade_sigla, alerta, min(periodo) AS primeiro_periodo, max(periodo) AS ultimo_periodo,
       count(*) AS total_periodos, arg_min(valor, place) AS valor_inicial,
       arg_max(valor, place) AS valor_final, max(periodo) = '2025-Q3' AS em_aberto
FROM (
    SELECT *, place - rank() OVER (PARTITION BY unidade_sigla, alerta ORDER BY place) AS quiet
    FROM raised JOIN year_cycles USING (periodo)
    WHERE unidade_sigla <> 'N.I.'
)
GROUP BY unidade_sigla, alerta, quiet
HAVING count(*) >= 2
