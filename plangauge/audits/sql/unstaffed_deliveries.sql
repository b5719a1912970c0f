-- uses: owned_deliveries, assignments
SELECT id_entrega, unidade_sigla, title AS nome_entrega, deadline::DATE AS prazo
FROM owned_deliveries
WHERE in_cycle AND id_entrega NOT IN (SELECT id_entrega FROM assignments)
