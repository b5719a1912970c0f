SELECT date_trunc('month', data_progresso)::DATE AS mes, ifnull(u.sigla, 'N.I.') AS unidade_sigla,
       count(DISTINCT e.id) AS total_registros,
       count(DISTINCT e.id) FILTER (e.created_at::DATE > last_day(data_progresso))
           AS registros_tardios
FROM planos_entregas_entregas_progressos AS e
LEFT JOIN planos_entregas_entregas AS d ON d.id = e.plano_entrega_entrega_id
LEFT JOIN planos_entregas AS p ON p.id = d.plano_entrega_id
LEFT JOIN unidades AS u ON u.id = p.unidade_id
WHERE e.deleted_at IS NULL AND data_progresso IS NOT NULL
GROUP BY ALL
