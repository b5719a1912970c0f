-- uses: owned_deliveries
SELECT id_entrega, unidade_sigla, title AS nome_entrega, progress AS meta_executada,
       CASE sign(target) WHEN -1 THEN 'Meta negativa' WHEN 0 THEN 'Meta zero'
            ELSE 'Meta ausente' END AS motivo
FROM owned_deliveries
WHERE in_cycle AND NOT eligible
