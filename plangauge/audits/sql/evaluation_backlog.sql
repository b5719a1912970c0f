WITH counted AS (
    FROM avaliacoes
    WHERE deleted_at IS NULL AND tipo_avaliacao_nota_id IN (SELECT id FROM tipos_avaliacoes_notas)
),
plans AS (
    SELECT 'PT' AS tipo_plano, p.id, p.unidade_id, p.data_fim, p.deleted_at,
           count(DISTINCT c.id) AS due, count(DISTINCT e.plano_trabalho_consolidacao_id) AS done,
           max(e.created_at) AS latest
    FROM planos_trabalhos AS p
    LEFT JOIN planos_trabalhos_consolidacoes AS c ON c.plano_trabalho_id = p.id
    LEFT JOIN counted AS e ON e.plano_trabalho_consolidacao_id = c.id
    GROUP BY ALL
    UNION ALL
    SELECT 'PE', p.id, p.unidade_id, p.data_fim, p.deleted_at,
           1, count(DISTINCT e.plano_entrega_id), max(e.created_at)
    FROM planos_entregas AS p
    LEFT JOIN counted AS e ON e.plano_entrega_id = p.id
    GROUP BY p.id, p.unidade_id, p.data_fim, p.deleted_at
)
SELECT tipo_plano, ifnull(u.sigla, 'N.I.') AS unidade_sigla,
       count(*) AS total_planos,
       count(*) FILTER (due = 0) AS sem_consolidacao,
       count(*) FILTER (due > 0 AND done = 0) AS sem_avaliacao,
       count(*) FILTER (done > 0 AND done < due) AS avaliados_em_parte,
       count(*) FILTER (done > 0 AND done = due) AS avaliados,
       ((20000 * avaliados + total_planos) // (2 * total_planos)) / 100 AS perc_avaliados,
       median(latest::DATE - data_fim::DATE) FILTER (done > 0 AND done = due) AS mediana_dias
FROM plans
LEFT JOIN unidades AS u ON u.id = plans.unidade_id
WHERE plans.deleted_at IS NULL AND year(data_fim) = 2025
GROUP BY tipo_plano, unidade_sigla
