-- uses: link_hours, hours_share_by_delivery, described_deliveries
SELECT unidade_sigla, id_entrega, proporcao_horas_perc, proporcao_horas_perc > 50 AS dominante,
       qtd_servidores, attained AS taxa_atingimento_perc
FROM (
    SELECT unidade_sigla, id_entrega, count(DISTINCT id_servidor) AS qtd_servidores
    FROM link_hours
    GROUP BY unidade_sigla, id_entrega
    QUALIFY
        row_number() OVER (PARTITION BY unidade_sigla ORDER BY sum(allotted) DESC, id_entrega) = 1
)
JOIN hours_share_by_delivery USING (unidade_sigla, id_entrega)
LEFT JOIN described_deliveries USING (id_entrega)
