-- uses: assignments, deliveries_per_person, described_deliveries
SELECT posicao_relativa_media, count(*) AS total_atribuicoes,
       count(*) FILTER (complete) AS total_concluidas,
       (20000 * total_concluidas + total_atribuicoes) // (2 * total_atribuicoes) / 100
           AS taxa_cumprimento_perc
FROM (SELECT DISTINCT unidade_sigla, id_servidor, id_entrega FROM assignments)
JOIN deliveries_per_person USING (unidade_sigla, id_servidor)
JOIN described_deliveries USING (id_entrega)
WHERE delivery_active AND eligible AND due
GROUP BY posicao_relativa_media
