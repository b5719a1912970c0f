-- The four grade indicators for each month.
-- uses: calendar_months, plan_grades
WITH figures AS (
    SELECT periodo, side, unidade_sigla, unidade_nome, unidade_id,
           grouping(unidade_id) = 1 AS by_name, count(*) AS n,
           (200 * sum(grade) + count(grade)) // nullif(2 * count(grade), 0) / 100 AS mean,
           (20000 * count(*) FILTER (grade = 2) + n) // (2 * n) / 100 AS low_share,
           (20000 * count(*) FILTER (grade = 5) + n) // (2 * n) / 100 AS top_share
    FROM plan_grades JOIN calendar_months ON first_day <= closes AND last_day >= opens
    GROUP BY periodo, side, unidade_sigla, unidade_nome, ROLLUP (unidade_id)
), people AS (
    FROM figures WHERE side = 'PT' AND by_name
)
SELECT periodo, 'i09_mean_grade' AS indicador, unidade_sigla, unidade_nome, NULL AS item,
       mean AS valor,
       CASE WHEN mean >= 4.5 THEN 'Excepcional' WHEN mean >= 3.5 THEN 'Alto desempenho'
            WHEN mean >= 2.5 THEN 'Adequado' WHEN mean >= 1.5 THEN 'Inadequado'
            ELSE 'Nao executado' END AS classe
FROM people
UNION ALL
SELECT periodo, 'i10_inadequate_share', unidade_sigla, unidade_nome, NULL, low_share,
       CASE WHEN low_share >= 30 THEN 'Atencao critica' WHEN low_share >= 15 THEN 'Atencao moderada'
            WHEN low_share >= 5 THEN 'Observacao' ELSE 'Baixa prevalencia' END
FROM people
UNION ALL
SELECT periodo, 'i11_exceptional_share', unidade_sigla, unidade_nome, NULL, top_share,
       CASE WHEN top_share >= 40 THEN 'Reconhecimento elevado'
            WHEN top_share >= 20 THEN 'Desempenho diferenciado'
            WHEN top_share >= 5 THEN 'Destaque pontual' ELSE 'Escala subutilizada' END
FROM people
UNION ALL
SELECT periodo, 'i12_pt_pe_coherence', work.unidade_sigla, work.unidade_nome, unidade_id,
       abs(round(work.mean - unit.mean, 2)) AS gap,
       CASE WHEN gap <= 1 THEN 'Coerente' WHEN gap <= 2 THEN 'Divergencia moderada'
            ELSE 'Alta divergencia' END
FROM figures AS work JOIN figures AS unit USING (periodo, unidade_id)
WHERE work.side = 'PT' AND unit.side = 'PE'
