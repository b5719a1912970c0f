SELECT count(*) AS total_planos,
       sum((tipo_modalidade_id IS NULL)::INT)::BIGINT AS sem_modalidade,
       total_planos - sem_modalidade AS com_modalidade,
       (2000 * com_modalidade + total_planos) // nullif(2 * total_planos, 0) / 10 AS perc_preenchido
FROM planos_trabalhos
WHERE deleted_at IS NULL
