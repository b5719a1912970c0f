-- uses: year_hours
SELECT unidade_sigla, plano_entrega_entrega_id AS id_entrega, count(*) AS total_vinculos,
       count(*) - count(forca_trabalho) AS sem_forca_trabalho
FROM year_hours JOIN planos_trabalhos_entregas ON plano_trabalho_id = plan_id
WHERE id_entrega IS NOT NULL
GROUP BY ALL
HAVING ifnull(max(forca_trabalho), 0) <= 0
