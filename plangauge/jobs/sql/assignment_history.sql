-- Finds the ruling plan day by day.
WITH ruled AS (
    SELECT usuario_id AS id_servidor, day, unidade_id, tipo_modalidade_id
    FROM (
        SELECT *,
               data_inicio::DATE + unnest(range(data_fim::DATE - data_inicio::DATE + 1))::INT AS day
        FROM planos_trabalhos
        WHERE deleted_at IS NULL AND usuario_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY usuario_id, day ORDER BY data_inicio DESC, id) = 1
), spells AS (
    SELECT id_servidor, min(day) AS inicio, max(day) AS fim, unidade_id, tipo_modalidade_id
    FROM (
        SELECT *, day - (row_number() OVER same_post)::INT AS island FROM ruled
        WINDOW same_post AS (PARTITION BY id_servidor, unidade_id, tipo_modalidade_id ORDER BY day)
    )
    GROUP BY id_servidor, unidade_id, tipo_modalidade_id, island
)
SELECT *,
       CASE WHEN lag(fim) OVER person IS NULL THEN 'Entrada'
            WHEN lag(fim) OVER person < inicio - 1 THEN 'Retorno'
            WHEN lag(unidade_id) OVER person IS DISTINCT FROM unidade_id THEN 'Unidade'
            ELSE 'Modalidade' END AS mudanca
FROM spells
WINDOW person AS (PARTITION BY id_servidor ORDER BY inicio)
