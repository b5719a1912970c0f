SELECT kind.nome AS tipo_avaliacao, count(*) AS total,
       count(*) - count(e.deleted_at) AS ativos, count(e.deleted_at) AS excluidos
FROM avaliacoes AS e, tipos_avaliacoes AS kind
WHERE e.tipo_avaliacao_id = kind.id
GROUP BY ALL
