-- uses: link_hours
SELECT unidade_sigla, responsavel_unico, round(total, 2)::DOUBLE AS horas_alocadas,
       round(part, 2)::DOUBLE AS horas_responsavel_unico,
       sign(part) * sign(total)
           * ((200000000 * abs(part) + 10000 * abs(total))::HUGEINT
              // nullif(20000 * abs(total), 0)::HUGEINT) / 100 AS perc_horas_responsavel_unico
FROM (
    SELECT unidade_sigla, count(DISTINCT id_entrega) FILTER (people = 1) AS responsavel_unico,
           sum(allotted) AS total, ifnull(sum(allotted) FILTER (people = 1), 0) AS part
    FROM (
        SELECT *,
               count(DISTINCT id_servidor) OVER (PARTITION BY unidade_sigla, id_entrega) AS people
        FROM link_hours
    )
    GROUP BY ALL
)
