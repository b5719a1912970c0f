-- uses: delivery_directory
SELECT id, descricao, descricao_entrega, nome_entrega
FROM planos_entregas_entregas JOIN delivery_directory USING (id)
ORDER BY id
LIMIT 200
