SELECT tabela, total, total - excluidos AS ativos, excluidos
FROM (
    SELECT 'unidades', count(*), count(deleted_at) FROM unidades
    UNION ALL SELECT 'usuarios', count(*), count(deleted_at) FROM usuarios
    UNION ALL SELECT 'tipos_modalidades', count(*), count(deleted_at) FROM tipos_modalidades
    UNION ALL SELECT 'planos_entregas', count(*), count(deleted_at) FROM planos_entregas
    UNION ALL SELECT 'planos_entregas_entregas', count(*), count(deleted_at)
              FROM planos_entregas_entregas
    UNION ALL SELECT 'planos_trabalhos', count(*), count(deleted_at) FROM planos_trabalhos
    UNION ALL SELECT 'planos_trabalhos_entregas', count(*), count(deleted_at)
              FROM planos_trabalhos_entregas
    UNION ALL SELECT 'planos_trabalhos_consolidacoes', count(*), count(deleted_at)
              FROM planos_trabalhos_consolidacoes
    UNION ALL SELECT 'avaliacoes', count(*), count(deleted_at) FROM avaliacoes
    UNION ALL SELECT 'tipos_avaliacoes', count(*), count(deleted_at) FROM tipos_avaliacoes
    UNION ALL SELECT 'tipos_avaliacoes_notas', count(*), 0 FROM tipos_avaliacoes_notas
) AS counts (tabela, total, excluidos)
