-- uses: labelled_evaluations
SELECT origem, id, tipo_avaliacao, valor_nota, descricao_nota, created_at
FROM labelled_evaluations, (VALUES ('PT'), ('PE')) AS sides (origem)
WHERE if(origem = 'PT', plano_trabalho_consolidacao_id, plano_entrega_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origem ORDER BY id) <= 20
