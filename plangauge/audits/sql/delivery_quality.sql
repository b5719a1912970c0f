SELECT count(*) AS total_registros,
       sum((plano_entrega_id IS NULL)::INT)::BIGINT AS sem_plano_pai,
       sum((deleted_at IS NULL)::INT)::BIGINT AS ativos, total_registros - ativos AS excluidos,
       sum((ifnull(progresso_esperado, 0) = 0)::INT)::BIGINT AS sem_meta_valida,
       sum((progresso_realizado IS NULL)::INT)::BIGINT AS sem_realizacao,
       sum((trim(concat(descricao, descricao_entrega), ' ') = '')::INT)::BIGINT AS sem_nome
FROM planos_entregas_entregas
