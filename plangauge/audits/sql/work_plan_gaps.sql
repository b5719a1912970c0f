-- uses: worked_days
WITH business_days AS (
    FROM (SELECT DATE '2025-01-01' + range::INT AS worked_on FROM range(365))
    WHERE isodow(worked_on) <= 5 AND strftime(worked_on, '%m-%d') NOT IN
        ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '11-20', '12-25')
),
person_days AS (
    SELECT id_servidor, situacao_funcional, worked_on, covered,
           count(covered) OVER (PARTITION BY id_servidor ORDER BY worked_on) AS covered_before,
           count(covered) OVER (PARTITION BY id_servidor) AS covered_in_all
    FROM (SELECT id AS id_servidor, situacao_funcional, worked_on
          FROM usuarios, business_days WHERE deleted_at IS NULL)
    LEFT JOIN (SELECT DISTINCT id_servidor, worked_on, true AS covered FROM worked_days)
        USING (id_servidor, worked_on)
)
SELECT id_servidor, situacao_funcional, min(worked_on) AS inicio, max(worked_on) AS fim,
       count(*) AS dias_uteis,
       CASE WHEN covered_in_all = 0 THEN 'Sem plano'
            WHEN covered_before = 0 THEN 'Inicial'
            WHEN covered_before = covered_in_all THEN 'Final'
            ELSE 'Entre planos' END AS tipo_lacuna
FROM person_days
WHERE covered IS NULL
GROUP BY id_servidor, situacao_funcional, covered_before, covered_in_all
