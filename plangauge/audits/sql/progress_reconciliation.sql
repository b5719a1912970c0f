WITH entries AS (
    SELECT plano_entrega_entrega_id AS delivery, progresso_realizado AS level,
           lag(progresso_realizado) OVER history AS level_before,
           lead(id) OVER history IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM planos_entregas_entregas_progressos)
    WHERE deleted_at IS NULL AND data_progresso IS NOT NULL AND progresso_realizado IS NOT NULL
    WINDOW history AS (
        PARTITION BY plano_entrega_entrega_id ORDER BY data_progresso, created_at NULLS FIRST, id)
),
compared AS (
    SELECT d.id AS id_entrega, u.sigla AS unidade_sigla,
           count(level) AS total_registros,
           count(*) FILTER (level < level_before) AS total_recuos,
           ifnull(d.progresso_realizado, 0)::DECIMAL(5, 2) AS progresso_declarado,
           max(level) FILTER (is_last) AS progresso_historico,
           d.progresso_esperado AS target
    FROM planos_entregas_entregas AS d
    JOIN planos_entregas AS p ON p.id = d.plano_entrega_id
    JOIN unidades AS u ON u.id = p.unidade_id
    LEFT JOIN entries ON delivery = d.id
    WHERE d.deleted_at IS NULL AND p.deleted_at IS NULL AND d.progresso_esperado > 0
      AND year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025
    GROUP BY ALL
)
SELECT * EXCLUDE (target),
       CASE WHEN progresso_declarado >= target AND ifnull(progresso_historico < target, true)
                THEN 'Conclusao sem respaldo'
            WHEN total_registros = 0 THEN 'Sem historico'
            WHEN progresso_declarado < target AND progresso_historico >= target
                THEN 'Conclusao nao declarada'
            WHEN progresso_declarado = progresso_historico THEN 'Confere'
            ELSE 'Divergente' END AS situacao
FROM compared
