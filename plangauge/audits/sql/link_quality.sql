SELECT count(*) AS total_vinculos,
       sum((plano_entrega_entrega_id IS NULL)::INT)::BIGINT AS sem_id_entrega,
       sum((forca_trabalho IS NULL)::INT)::BIGINT AS forca_trabalho_nula,
       sum(((forca_trabalho = 0) IS TRUE)::INT)::BIGINT AS forca_trabalho_zero,
       sum(((forca_trabalho > 100) IS TRUE)::INT)::BIGINT AS forca_trabalho_acima_100
FROM planos_trabalhos_entregas
