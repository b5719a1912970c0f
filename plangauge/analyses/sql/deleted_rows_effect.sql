-- uses: named_plans, delivery_links, described_deliveries
WITH runs (everything) AS (
    VALUES (false), (true)
), work AS (
    FROM runs JOIN named_plans ON in_period AND (everything OR active)
), execution AS (
    SELECT everything, u.sigla, count(*) AS n, count(*) FILTER (complete) AS n_complete,
           sum(ratio) AS ratios
    FROM runs, described_deliveries, planos_entregas AS p, unidades AS u
    WHERE plano_entrega_id = p.id AND p.unidade_id = u.id AND eligible
      AND year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025
      AND (everything OR delivery_active AND p.deleted_at IS NULL)
    GROUP BY ALL
), business_days AS (
    SELECT DATE '2025-01-01' + range::INT AS worked_on
    FROM range(365)
    WHERE isodow(worked_on) <= 5 AND strftime(worked_on, '%m-%d') NOT IN
        ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '11-20', '12-25')
), figures (indicador, everything, unidade_sigla, figure) AS (
    SELECT 'i01', everything, unidade_sigla, count(DISTINCT (id_servidor, modalidade))::DOUBLE
    FROM work WHERE id_servidor IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'i02', everything, sigla, (20000 * n_complete + n) // (2 * n) / 100 FROM execution
    UNION ALL
    SELECT 'i04', everything, sigla, (ratios + 5000 * n) // (10000 * n) / 100 FROM execution
    UNION ALL
    SELECT 'i05', everything, unidade_sigla,
           (200 * count(DISTINCT (id_servidor, id_entrega)) + count(DISTINCT id_servidor))
               // (2 * count(DISTINCT id_servidor)) / 100
    FROM work JOIN delivery_links USING (plan_id) WHERE id_servidor IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'i07', everything, unidade_sigla, sum(total)
    FROM (
        SELECT everything, unidade_sigla, unidade_nome, id_entrega,
               round(sum(8 * fraction), 2) AS total
        FROM work
        JOIN business_days ON worked_on >= first_day AND worked_on <= last_day
        JOIN delivery_links USING (plan_id)
        GROUP BY ALL
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'i09', everything, unidade_sigla, count(*)
    FROM work, planos_trabalhos_consolidacoes AS c, avaliacoes AS e, tipos_avaliacoes_notas AS g
    WHERE c.plano_trabalho_id = plan_id AND e.plano_trabalho_consolidacao_id = c.id
      AND e.tipo_avaliacao_nota_id = g.id AND (everything OR e.deleted_at IS NULL)
    GROUP BY ALL
)
SELECT indicador, unidade_sigla, max(figure) FILTER (NOT everything) AS valor_ativos,
       max(figure) FILTER (everything) AS valor_com_excluidos
FROM figures
GROUP BY ALL
