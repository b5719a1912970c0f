-- uses: named_plans, grade_scale, planning_cycles
WITH figures AS (
    SELECT place, ciclo, unidade_sigla, unidade_nome, count(*) AS n,
           (200 * sum(valor_nota) + count(valor_nota)) // nullif(2 * count(valor_nota), 0) AS mean,
           (20000 * count(*) FILTER (valor_nota = 2) + n) // (2 * n) AS low_share,
           (20000 * count(*) FILTER (valor_nota = 5) + n) // (2 * n) AS top_share
    FROM named_plans, planning_cycles, planos_trabalhos_consolidacoes AS c, avaliacoes AS e,
         grade_scale AS g
    WHERE active AND first_day <= closes AND last_day >= opens AND c.plano_trabalho_id = plan_id
      AND e.plano_trabalho_consolidacao_id = c.id AND e.tipo_avaliacao_nota_id = g.id
      AND e.deleted_at IS NULL
    GROUP BY place, ciclo, unidade_sigla, unidade_nome
)
SELECT ciclo AS periodo, unidade_sigla, unidade_nome, n AS total_avaliacoes_pt,
       mean / 100 AS media_nota_pt, low_share / 100 AS perc_inadequado,
       top_share / 100 AS perc_excepcional, (mean - earlier) / 100 AS variacao_media
FROM figures
LEFT JOIN (SELECT place + 1 AS place, unidade_sigla, unidade_nome, mean AS earlier FROM figures)
    USING (place, unidade_sigla, unidade_nome)
