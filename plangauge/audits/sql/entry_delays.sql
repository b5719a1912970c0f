-- uses: calendar_months, named_plans
WITH records AS (
    SELECT tabela, entered, unidade_sigla, first_day, last_day
    FROM (
        SELECT 'planos_trabalhos' AS tabela, created_at AS entered, id AS plan_id
        FROM planos_trabalhos
        UNION ALL
        SELECT 'planos_trabalhos_entregas', created_at, plano_trabalho_id
        FROM planos_trabalhos_entregas WHERE plano_entrega_entrega_id IS NOT NULL
        UNION ALL
        SELECT 'avaliacoes', e.created_at, c.plano_trabalho_id
        FROM avaliacoes AS e
        JOIN planos_trabalhos_consolidacoes AS c ON c.id = e.plano_trabalho_consolidacao_id
        JOIN tipos_avaliacoes_notas AS g ON g.id = e.tipo_avaliacao_nota_id
        WHERE e.deleted_at IS NULL
    )
    JOIN named_plans USING (plan_id)
    WHERE active
    UNION ALL
    SELECT 'planos_entregas_entregas', d.created_at, ifnull(u.sigla, 'N.I.'),
           p.data_inicio::DATE, p.data_fim::DATE
    FROM planos_entregas_entregas AS d
    JOIN planos_entregas AS p ON p.id = d.plano_entrega_id
    LEFT JOIN unidades AS u ON u.id = p.unidade_id
    WHERE d.deleted_at IS NULL AND p.deleted_at IS NULL
), delays AS (
    SELECT periodo, unidade_sigla, tabela,
           if(entered::DATE > closes, entered::DATE - closes, 0)::INT AS delay
    FROM records JOIN calendar_months ON first_day <= closes AND last_day >= opens
)
SELECT periodo, unidade_sigla, tabela,
       count(*) AS total_registros, count(*) FILTER (delay > 0) AS total_tardios,
       (20000 * total_tardios + total_registros) // (2 * total_registros) / 100 AS tardios_perc,
       list(delay ORDER BY delay)[(95 * total_registros + 99) // 100] AS dias_ate_cobertura,
       max(delay) AS maior_atraso_dias
FROM delays
GROUP BY periodo, unidade_sigla, tabela
