SELECT count(*) AS total_planos,
       sum((deleted_at IS NULL)::INT)::BIGINT AS ativos, total_planos - ativos AS excluidos,
       sum((usuario_id IS NULL)::INT)::BIGINT AS sem_servidor,
       sum((unidade_id IS NULL)::INT)::BIGINT AS sem_unidade,
       sum((data_inicio IS NULL OR data_fim IS NULL)::INT)::BIGINT AS sem_vigencia
FROM planos_trabalhos
