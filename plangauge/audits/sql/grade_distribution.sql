-- uses: labelled_evaluations
SELECT tipo_avaliacao, valor_nota, descricao_nota, count(*) AS total_avaliacoes
FROM labelled_evaluations
GROUP BY ALL
