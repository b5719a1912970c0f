-- uses: assignments, deliveries_per_person
SELECT unidade_sigla, id_servidor, nome_servidor, qtd_entregas_por_servidor,
       media_entregas_por_servidor_unidade,
       count(DISTINCT id_entrega) AS entregas_exclusivas,
       count(DISTINCT id_entrega) FILTER (anywhere = 1) AS entregas_sem_cobertura
FROM deliveries_per_person
JOIN (
    SELECT unidade_sigla, id_servidor, id_entrega,
           count(DISTINCT id_servidor) OVER (PARTITION BY id_entrega, unidade_sigla) AS in_sigla,
           count(DISTINCT id_servidor) OVER (PARTITION BY id_entrega) AS anywhere
    FROM assignments
) USING (unidade_sigla, id_servidor)
WHERE in_sigla = 1 AND posicao_relativa_media = 'Acima da media'
GROUP BY ALL
