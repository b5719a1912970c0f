-- uses: named_plans, delivery_links, effort_fill_by_unit
WITH plans AS (FROM named_plans WHERE active AND in_period)
SELECT 'planos_no_periodo' AS verificacao, count(*) AS valor, valor > 0 AS ok FROM plans
UNION ALL
SELECT 'vinculos_no_periodo', count(*), count(*) > 0 FROM plans JOIN delivery_links USING (plan_id)
UNION ALL
SELECT 'planos_sem_entregas', count(*), count(*) = 0
FROM plans ANTI JOIN delivery_links USING (plan_id)
UNION ALL
SELECT 'vinculos_acima_100', count(*), count(*) = 0
FROM planos_trabalhos_entregas WHERE forca_trabalho > 100
UNION ALL
SELECT 'siglas_pouco_preenchidas', count(*), count(*) = 0
FROM effort_fill_by_unit WHERE perc_preenchido < 50
