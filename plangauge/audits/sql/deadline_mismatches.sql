-- uses: owned_deliveries
SELECT id_entrega, unidade_sigla, title AS nome_entrega, deadline::DATE AS prazo,
       first_day AS inicio_plano, last_day AS fim_plano,
       CASE sign(year(deadline) - 2025)
            WHEN -1 THEN 'Prazo anterior' WHEN 0 THEN 'Plano fora do periodo'
            WHEN 1 THEN 'Prazo posterior' ELSE 'Sem prazo' END AS motivo
FROM owned_deliveries
WHERE eligible AND (due IS TRUE) <> (in_cycle IS TRUE)
