-- uses: named_plans, delivery_links
SELECT unidade_sigla, count(*) AS total_vinculos,
       count(*) FILTER (fraction > 0) AS com_forca_trabalho,
       (2000 * com_forca_trabalho + total_vinculos) // (2 * total_vinculos) / 10 AS perc_preenchido
FROM named_plans JOIN delivery_links USING (plan_id)
WHERE active
GROUP BY unidade_sigla
