-- Each work plan's hours in 2025, and those of its whole sigla.
-- uses: worked_days
SELECT plan_id, id_servidor, unidade_sigla, unidade_nome, 8 * count(*) AS available,
       sum(8 * count(*)) OVER (PARTITION BY unidade_sigla) AS capacity
FROM worked_days
WHERE year(worked_on) = 2025
GROUP BY plan_id, id_servidor, unidade_sigla, unidade_nome
