-- uses: link_hours
WITH RECURSIVE descent (top, id_entrega, steps) AS (
    SELECT id, id, 0
    FROM planos_entregas_entregas AS d
    WHERE NOT EXISTS (FROM planos_entregas_entregas WHERE id = d.entrega_pai_id)
    UNION ALL
    SELECT top, id, steps + 1
    FROM descent JOIN planos_entregas_entregas ON entrega_pai_id = id_entrega
)
SELECT top AS id_entrega, count(DISTINCT descent.id_entrega) AS total_entregas,
       max(steps) AS profundidade,
       round(ifnull(sum(allotted) FILTER (steps = 0), 0), 2)::DOUBLE AS horas_proprias,
       round(ifnull(sum(allotted), 0), 2)::DOUBLE AS horas_cascata
FROM descent LEFT JOIN link_hours USING (id_entrega)
GROUP BY top
