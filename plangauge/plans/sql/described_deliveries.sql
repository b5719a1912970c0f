-- Every delivery. `ratio` is in units of 1e-8; both it and `attained` round half away from zero.
SELECT id AS id_entrega, plano_entrega_id, unidade_id AS executor, data_fim AS deadline,
       deleted_at IS NULL AS delivery_active,
       if(trim(descricao_entrega, ' ') <> '', trim(descricao_entrega, ' '), 'N.I.') AS detail,
       if(trim(descricao, ' ') <> '', trim(descricao, ' '), detail) AS title,
       progresso_esperado AS target, ifnull(progresso_realizado, 0)::DECIMAL(5, 2) AS progress,
       ifnull(target > 0, false) AS eligible, progress >= target AS complete,
       year(data_fim) = 2025 AS due,
       if(eligible, target * 100, NULL)::BIGINT AS target_cents,
       abs(progress * 100)::BIGINT AS progress_cents,
       (200000000 * progress_cents + target_cents) // (2 * target_cents) AS ratio,
       sign(progress) * ((20000 * progress_cents + target_cents) // (2 * target_cents)) / 100
           AS attained
FROM planos_entregas_entregas
