-- uses: owned_deliveries, link_hours
SELECT CASE WHEN total <= 0 THEN 'ate_0' WHEN total <= 8 THEN 'ate_8'
            WHEN total <= 40 THEN 'ate_40' WHEN total <= 160 THEN 'ate_160'
            WHEN total <= 1920 THEN 'ate_1920' ELSE 'acima_1920' END AS faixa_horas,
       count(*) AS total_entregas,
       (sum(ratio) + 5000 * count(*)) // (10000 * count(*)) / 100 AS score_atingimento_perc
FROM (
    SELECT id_entrega, ratio, ifnull(sum(allotted), 0) AS total
    FROM owned_deliveries LEFT JOIN link_hours USING (id_entrega)
    WHERE in_cycle AND eligible
    GROUP BY ALL
)
GROUP BY faixa_horas
