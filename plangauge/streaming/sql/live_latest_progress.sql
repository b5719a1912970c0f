-- uses: described_deliveries
SELECT DISTINCT ON (id_entrega) id_entrega, id AS id_progresso, data_progresso, progresso_realizado,
       if(eligible, progresso_realizado >= target, NULL) AS concluida
FROM planos_entregas_entregas_progressos
JOIN described_deliveries ON id_entrega = plano_entrega_entrega_id
WHERE deleted_at IS NULL AND data_progresso IS NOT NULL AND progresso_realizado IS NOT NULL
ORDER BY data_progresso DESC, created_at DESC NULLS LAST, id DESC
