-- uses: delivery_attainment
SELECT id_entrega, unidade_sigla, taxa_atingimento_perc,
       CASE sign(meta_executada - meta_planejada)
           WHEN 1 THEN 'Superexecutada' WHEN 0 THEN 'No alvo' ELSE 'Subexecutada'
       END AS status_tres_faixas,
       if(taxa_atingimento_perc >= 70 AND taxa_atingimento_perc < 80,
          'Em andamento', status_entrega) AS status_limiar_80
FROM delivery_attainment
