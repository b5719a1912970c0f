-- Completion rate, attainment score and delivery attainment for each month.
-- uses: calendar_months, owned_deliveries, delivery_attainment
SELECT *,
       CASE WHEN valor >= 90 THEN 'A - Alto desempenho'
            WHEN valor >= 70 THEN 'B - Bom desempenho'
            WHEN valor >= 50 THEN 'C - Desempenho intermediario'
            ELSE 'D - Baixo desempenho' END AS classe
FROM (
    SELECT periodo, unidade_sigla, min(owner_name) AS unidade_nome,
           (20000 * count(*) FILTER (complete) + count(*)) // (2 * count(*)) / 100
               AS i02_completion_rate,
           (sum(ratio) + 5000 * count(*)) // (10000 * count(*)) / 100 AS i04_attainment_index
    FROM owned_deliveries JOIN calendar_months ON first_day <= closes AND last_day >= opens
    WHERE eligible
    GROUP BY periodo, unidade_sigla
) UNPIVOT (valor FOR indicador IN (i02_completion_rate, i04_attainment_index))
UNION ALL BY NAME
SELECT strftime(deadline, '%Y-%m') AS periodo, 'i03_delivery_attainment' AS indicador,
       unidade_sigla, id_entrega AS item, taxa_atingimento_perc AS valor, status_entrega AS classe
FROM delivery_attainment JOIN described_deliveries USING (id_entrega)
