SELECT d.id, executor.sigla AS unidade_sigla, executor.nome AS unidade_nome,
       CASE WHEN trim(descricao, ' ') <> '' THEN trim(descricao, ' ')
            WHEN trim(descricao_entrega, ' ') <> '' THEN trim(descricao_entrega, ' ')
       END AS nome_entrega,
       if(d.deleted_at IS NULL, 'ATIVO', 'EXCLUIDO') AS status_registro
FROM planos_entregas_entregas AS d LEFT JOIN unidades AS executor ON executor.id = d.unidade_id
