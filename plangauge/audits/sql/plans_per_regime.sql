-- uses: named_plans
SELECT modalidade, count(*) AS total_planos FROM named_plans WHERE active GROUP BY ALL
