SELECT plano_trabalho_id, usuario_id, count(*) AS total_vinculos,
       sum(forca_trabalho)::DOUBLE AS soma_forca,
       ifnull(sum(forca_trabalho) FILTER (l.deleted_at IS NULL), 0)::DOUBLE AS soma_forca_ativos,
       count(plano_entrega_entrega_id) - count(DISTINCT plano_entrega_entrega_id)
           AS vinculos_repetidos
FROM planos_trabalhos AS p, planos_trabalhos_entregas AS l
WHERE plano_trabalho_id = p.id AND p.deleted_at IS NULL
GROUP BY ALL
HAVING sum(forca_trabalho) > 100
