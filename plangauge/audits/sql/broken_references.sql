WITH relations (tabela, coluna, target) AS (
    VALUES ('unidades', 'unidade_pai_id', 'unidades'),
           ('planos_entregas', 'unidade_id', 'unidades'),
           ('planos_entregas_entregas', 'plano_entrega_id', 'planos_entregas'),
           ('planos_entregas_entregas', 'unidade_id', 'unidades'),
           ('planos_entregas_entregas', 'entrega_pai_id', 'planos_entregas_entregas'),
           ('planos_trabalhos', 'usuario_id', 'usuarios'),
           ('planos_trabalhos', 'unidade_id', 'unidades'),
           ('planos_trabalhos', 'tipo_modalidade_id', 'tipos_modalidades'),
           ('planos_trabalhos_entregas', 'plano_trabalho_id', 'planos_trabalhos'),
           ('planos_trabalhos_entregas', 'plano_entrega_entrega_id', 'planos_entregas_entregas'),
           ('planos_trabalhos_consolidacoes', 'plano_trabalho_id', 'planos_trabalhos'),
           ('avaliacoes', 'plano_trabalho_consolidacao_id', 'planos_trabalhos_consolidacoes'),
           ('avaliacoes', 'plano_entrega_id', 'planos_entregas'),
           ('avaliacoes', 'tipo_avaliacao_id', 'tipos_avaliacoes'),
           ('avaliacoes', 'tipo_avaliacao_nota_id', 'tipos_avaliacoes_notas'),
           ('avaliacoes', 'avaliador_id', 'usuarios')
), every_row AS (
    SELECT 'unidades' AS tabela, * FROM unidades
    UNION ALL BY NAME SELECT 'usuarios' AS tabela, * FROM usuarios
    UNION ALL BY NAME SELECT 'tipos_modalidades' AS tabela, * FROM tipos_modalidades
    UNION ALL BY NAME SELECT 'planos_entregas' AS tabela, * FROM planos_entregas
    UNION ALL BY NAME SELECT 'planos_entregas_entregas' AS tabela, * FROM planos_entregas_entregas
    UNION ALL BY NAME SELECT 'planos_trabalhos' AS tabela, * FROM planos_trabalhos
    UNION ALL BY NAME SELECT 'planos_trabalhos_entregas' AS tabela, * FROM planos_trabalhos_entregas
    UNION ALL BY NAME
        SELECT 'planos_trabalhos_consolidacoes' AS tabela, * FROM planos_trabalhos_consolidacoes
    UNION ALL BY NAME SELECT 'avaliacoes' AS tabela, * FROM avaliacoes
    UNION ALL BY NAME SELECT 'tipos_avaliacoes' AS tabela, * FROM tipos_avaliacoes
    UNION ALL BY NAME SELECT 'tipos_avaliacoes_notas' AS tabela, * FROM tipos_avaliacoes_notas
), pointers AS (
    SELECT relations.*, r.id AS source_id, to_json(r) ->> coluna AS pointed_at
    FROM relations LEFT JOIN every_row AS r ON r.tabela = relations.tabela
)
SELECT p.tabela, coluna, count(source_id) AS total, count(source_id) - count(pointed_at) AS nulos,
       count(pointed_at) - count(found.id) AS orfaos, count(found.deleted_at) AS para_excluidos
FROM pointers AS p LEFT JOIN every_row AS found ON found.tabela = target AND found.id = pointed_at
GROUP BY ALL
