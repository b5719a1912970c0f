WITH entries AS (
    SELECT 'tipos_modalidades' AS catalogo, id, nome, deleted_at FROM tipos_modalidades
    UNION ALL
    SELECT 'tipos_avaliacoes', id, nome, deleted_at FROM tipos_avaliacoes
), uses AS (
    SELECT 'tipos_modalidades' AS catalogo, tipo_modalidade_id AS id, created_at, 1 AS one
    FROM planos_trabalhos WHERE deleted_at IS NULL
    UNION ALL
    SELECT 'tipos_avaliacoes', tipo_avaliacao_id, created_at, 1
    FROM avaliacoes WHERE deleted_at IS NULL
)
SELECT catalogo, id, nome, count(one) AS total_usos,
       min(created_at)::DATE AS primeiro_uso, max(created_at)::DATE AS ultimo_uso,
       count(*) OVER (PARTITION BY catalogo, nome) - 1 AS total_homonimos,
       if(deleted_at IS NULL, if(total_usos > 0, 'Em uso', 'Sem uso'),
          if(total_usos > 0, 'Excluido em uso', 'Excluido')) AS situacao
FROM entries LEFT JOIN uses USING (catalogo, id)
GROUP BY catalogo, id, nome, deleted_at
