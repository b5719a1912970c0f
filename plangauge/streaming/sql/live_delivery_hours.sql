-- uses: link_hours
SELECT id_entrega, count(*) AS total_vinculos, round(sum(allotted), 2)::DOUBLE AS total_horas
FROM link_hours
GROUP BY ALL
