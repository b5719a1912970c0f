-- Undeleted evaluations with their type and grade row as stored.
SELECT e.*, kind.nome AS tipo_avaliacao, g.nota AS valor_nota, g.descricao AS descricao_nota
FROM avaliacoes AS e, tipos_avaliacoes AS kind, tipos_avaliacoes_notas AS g
WHERE e.tipo_avaliacao_id = kind.id AND e.tipo_avaliacao_nota_id = g.id AND e.deleted_at IS NULL
