-- uses: named_plans
SELECT year(first_day)::INT AS ano_inicio, count(*) AS total_planos_ativos
FROM named_plans
WHERE active AND first_day IS NOT NULL
GROUP BY ALL
