-- uses: owned_deliveries
SELECT unidade_sigla, id_entrega, title AS nome_entrega, detail AS descricao_entrega,
       target AS meta_planejada, progress AS meta_executada, attained AS taxa_atingimento_perc,
       CASE WHEN attained > 100 THEN 'Superexecutada' WHEN attained = 100 THEN 'Concluida'
            WHEN attained >= 70 THEN 'Parcialmente cumprida' WHEN attained > 0 THEN 'Em andamento'
            ELSE 'Nao executada' END AS status_entrega
FROM owned_deliveries
WHERE eligible AND due
