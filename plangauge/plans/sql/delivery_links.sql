-- The links that name a delivery, with the share as a fraction.
SELECT plano_trabalho_id AS plan_id, plano_entrega_entrega_id AS id_entrega,
       ifnull(forca_trabalho, 0) * 0.01 AS fraction, deleted_at IS NULL AS link_active
FROM planos_trabalhos_entregas
WHERE id_entrega IS NOT NULL
