-- Every work plan with its unit, regime and person named.
SELECT p.id AS plan_id, p.usuario_id AS id_servidor, p.unidade_id, p.data_inicio,
       p.data_inicio::DATE AS first_day, p.data_fim::DATE AS last_day,
       p.deleted_at IS NULL AS active,
       year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025 AS in_period,
       ifnull((SELECT sigla FROM unidades WHERE id = p.unidade_id), 'N.I.') AS unidade_sigla,
       ifnull((SELECT nome FROM unidades WHERE id = p.unidade_id), 'N.I.') AS unidade_nome,
       ifnull((SELECT nome FROM usuarios WHERE id = p.usuario_id), 'N.I.') AS nome_servidor,
       ifnull((SELECT nome FROM tipos_modalidades WHERE id = p.tipo_modalidade_id), 'N.I.')
           AS modalidade
FROM planos_trabalhos AS p
