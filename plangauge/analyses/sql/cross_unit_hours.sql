-- uses: link_hours
WITH flows AS (
    SELECT w.unidade_id AS giver, p.unidade_id AS taker,
           count(DISTINCT id_servidor) AS total_servidores,
           count(DISTINCT id_entrega) AS total_entregas,
           sum(allotted) AS given,
           (10000 * sum(sum(allotted)) OVER (PARTITION BY p.unidade_id))::HUGEINT AS received
    FROM link_hours
    JOIN planos_trabalhos AS w ON w.id = plan_id
    LEFT JOIN planos_entregas_entregas AS d ON d.id = id_entrega
    LEFT JOIN planos_entregas AS p ON p.id = d.plano_entrega_id
    GROUP BY w.unidade_id, p.unidade_id
)
SELECT f.giver AS unidade_origem_id, f.taker AS unidade_destino_id,
       f.total_servidores, f.total_entregas, round(f.given, 2)::DOUBLE AS horas,
       sign(f.given) * sign(f.received)
           * ((20000 * (10000 * abs(f.given))::HUGEINT + abs(f.received))
              // nullif(2 * abs(f.received), 0)) / 100 AS perc_do_destino,
       CASE WHEN f.giver IS NOT NULL AND f.taker IS NOT NULL
            THEN round(f.given - ifnull(back.given, 0), 2)::DOUBLE END AS saldo_horas
FROM flows AS f
LEFT JOIN flows AS back ON back.giver = f.taker AND back.taker = f.giver
