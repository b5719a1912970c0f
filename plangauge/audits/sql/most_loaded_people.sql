-- uses: named_plans, delivery_links
SELECT id_servidor, nome_servidor, unidade_sigla,
       count(DISTINCT id_entrega) AS qtd_entregas_vinculadas
FROM named_plans JOIN delivery_links USING (plan_id)
WHERE active
GROUP BY ALL
ORDER BY qtd_entregas_vinculadas DESC, id_servidor NULLS FIRST, unidade_sigla
LIMIT 20
