-- uses: owned_deliveries
SELECT unidade_sigla, min(owner_name) AS unidade_nome, count(*) AS total_no_ciclo,
       sum(target)::DOUBLE AS soma_planejada, sum(progress)::DOUBLE AS soma_executada,
       sign(sum(progress))
           * (((2000000 * abs(sum(progress)))::BIGINT + sum(target_cents))
              // (2 * sum(target_cents))) / 100 AS score_ponderado_perc
FROM owned_deliveries
WHERE in_cycle AND eligible
GROUP BY unidade_sigla
