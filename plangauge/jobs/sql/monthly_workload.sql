-- Deliveries per person, team sizes, planned hours and shares of capacity for each month.
-- uses: calendar_months, assignments, worked_days, described_deliveries
WITH assigned AS (
    FROM assignments JOIN calendar_months ON first_day <= closes AND last_day >= opens
), loads AS (
    SELECT periodo, unidade_sigla, min(unidade_nome) AS unidade_nome, id_servidor AS item,
           count(DISTINCT id_entrega) AS valor
    FROM assigned GROUP BY ALL
), teams AS (
    SELECT periodo, unidade_sigla, id_entrega, min(unidade_nome) AS least_name,
           count(DISTINCT id_servidor) AS people
    FROM assigned GROUP BY ALL
), worked AS (
    SELECT strftime(worked_on, '%Y-%m') AS periodo, plan_id, unidade_sigla, unidade_nome,
           8 * count(*) AS available
    FROM worked_days WHERE year(worked_on) = 2025 GROUP BY ALL
), allotted AS (
    SELECT *, available * fraction AS amount
    FROM (
        SELECT *, sum(available) OVER (PARTITION BY periodo, unidade_sigla) AS capacity FROM worked
    )
    JOIN delivery_links USING (plan_id)
    LEFT JOIN described_deliveries USING (id_entrega)
)
SELECT *, 'i05_deliveries_per_person' AS indicador,
       CASE sign(100 * valor
                 - (200 * sum(valor) OVER unit + count(*) OVER unit) // (2 * count(*) OVER unit))
            WHEN 1 THEN 'Acima da media' WHEN -1 THEN 'Abaixo da media'
            ELSE 'Na media' END AS classe
FROM loads
WINDOW unit AS (PARTITION BY periodo, unidade_sigla)
UNION ALL BY NAME
SELECT periodo, 'i06_responsibility_size' AS indicador, unidade_sigla,
       min(least_name) AS unidade_nome,
       ['1 servidor', '2 servidores', '3 servidores', '4+ servidores'][least(people, 4)] AS item,
       count(*) AS valor
FROM teams GROUP BY ALL
UNION ALL BY NAME
SELECT periodo, 'i07_planned_hours' AS indicador, unidade_sigla, unidade_nome, id_entrega AS item,
       round(sum(amount), 2)::DOUBLE AS valor
FROM allotted GROUP BY ALL
UNION ALL BY NAME
SELECT periodo, 'i08_hours_share' AS indicador, unidade_sigla, min(unidade_nome) AS unidade_nome,
       ifnull(title, 'N.I.') AS item,
       sign(sum(amount)) * (((20000 * abs(sum(amount)))::BIGINT + capacity) // (2 * capacity)) / 100
           AS valor
FROM allotted GROUP BY periodo, unidade_sigla, item, capacity
