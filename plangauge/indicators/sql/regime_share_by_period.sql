-- uses: named_plans
WITH halves (place, periodo, opens, closes) AS (
    VALUES (1, '2024-S1', DATE '2024-01-01', DATE '2024-06-30'),
           (2, '2024-S2', DATE '2024-07-01', DATE '2024-12-31'),
           (3, '2025-S1', DATE '2025-01-01', DATE '2025-06-30'),
           (4, '2025-S2', DATE '2025-07-01', DATE '2025-12-31')
), shares AS (
    SELECT *, (20000 * n + sum(n) OVER half) // (2 * sum(n) OVER half) AS hundredths
    FROM (
        SELECT place, periodo, modalidade, count(DISTINCT id_servidor) AS n
        FROM named_plans JOIN halves ON first_day <= closes AND last_day >= opens
        WHERE active AND id_servidor IS NOT NULL
        GROUP BY ALL
    )
    WINDOW half AS (PARTITION BY place)
)
SELECT s.periodo, s.modalidade, s.n AS total_servidores, s.hundredths / 100 AS proporcao_perc,
       (s.hundredths - earlier.hundredths) / 100 AS variacao_pp
FROM shares AS s
LEFT JOIN shares AS earlier ON earlier.modalidade = s.modalidade AND earlier.place = s.place - 1
