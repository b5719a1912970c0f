-- uses: owned_deliveries
SELECT unidade_sigla, data_referencia, count(*) AS total_no_ciclo,
       count(*) FILTER (reported >= target) AS total_concluidas,
       (20000 * total_concluidas + total_no_ciclo) // (2 * total_no_ciclo) / 100
           AS taxa_cumprimento_perc
FROM (
    SELECT unidade_sigla, data_referencia, target, (
        SELECT progresso_realizado FROM planos_entregas_entregas_progressos
        WHERE plano_entrega_entrega_id = id_entrega AND deleted_at IS NULL
          AND progresso_realizado IS NOT NULL AND data_progresso::DATE <= data_referencia
        ORDER BY data_progresso DESC, created_at DESC NULLS LAST, id DESC
        LIMIT 1
    ) AS reported
    FROM owned_deliveries,
         (SELECT last_day(make_date(2025, range, 1)) AS data_referencia FROM range(1, 13))
    WHERE in_cycle AND eligible
)
GROUP BY unidade_sigla, data_referencia
