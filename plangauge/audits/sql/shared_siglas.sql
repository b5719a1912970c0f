SELECT min(sigla) AS unidade_sigla, count(*) AS total_unidades,
       count(DISTINCT sigla) AS total_grafias, count(DISTINCT nome) AS total_nomes
FROM unidades
WHERE sigla IS NOT NULL
GROUP BY lower(strip_accents(rtrim(sigla, ' ')))
HAVING count(*) > 1
