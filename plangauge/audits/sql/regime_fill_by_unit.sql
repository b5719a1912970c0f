-- uses: named_plans
SELECT unidade_sigla, count(*) AS total_planos,
       count(*) - count(tipo_modalidade_id) AS sem_modalidade,
       count(tipo_modalidade_id) AS com_modalidade,
       (2000 * com_modalidade + total_planos) // (2 * total_planos) / 10 AS perc_preenchido
FROM named_plans JOIN planos_trabalhos ON id = plan_id
WHERE active
GROUP BY unidade_sigla
