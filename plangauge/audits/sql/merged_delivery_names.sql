-- uses: hours_share, hours_share_by_delivery, described_deliveries
SELECT unidade_sigla, nome_entrega, count(*) AS total_entregas,
       any_value(merged.horas_planejadas_entrega) AS horas_planejadas,
       any_value(merged.proporcao_horas_perc) AS proporcao_horas_perc,
       max(single.proporcao_horas_perc) AS maior_proporcao_perc,
       CASE WHEN nome_entrega = 'N.I.' THEN 'Sem nome'
            WHEN count(plano_entrega_id) > count(DISTINCT plano_entrega_id) THEN 'Repetida no plano'
            ELSE 'Recorrente' END AS motivo
FROM hours_share AS merged
JOIN hours_share_by_delivery AS single USING (unidade_sigla, nome_entrega)
LEFT JOIN described_deliveries USING (id_entrega)
GROUP BY unidade_sigla, nome_entrega
HAVING count(*) > 1
