SELECT id, nota_texto, descricao,
       coalesce(
           list_position(
               ['Não executado', 'Inadequado', 'Adequado', 'Alto desempenho', 'Excepcional'],
               trim(nota_texto, '"')
           ),
           list_position(['1', '2', '3', '4', '5'], trim(nota_texto, '"'))
       ) AS valor_nota
FROM (
    SELECT *,
           if(json_type(TRY_CAST(nota AS JSON)) = 'VARCHAR', TRY_CAST(nota AS JSON) ->> '$', nota)
               AS nota_texto
    FROM tipos_avaliacoes_notas
)
