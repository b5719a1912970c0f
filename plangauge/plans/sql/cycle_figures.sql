-- Each sigla's counts, rate and score for the cycle of 2025.
-- uses: owned_deliveries
SELECT unidade_sigla, min(owner_name) FILTER (eligible) AS unidade_nome,
       count(*) AS registered, count(*) FILTER (eligible) AS n,
       count(*) FILTER (eligible AND due) AS n_due,
       count(*) FILTER (eligible AND complete) AS n_complete,
       (2000 * n_due + n) // nullif(2 * n, 0) / 10 AS due_share,
       (20000 * n_complete + n) // nullif(2 * n, 0) / 100 AS rate,
       (sum(ratio) + 5000 * n) // nullif(10000 * n, 0) / 100 AS score
FROM owned_deliveries
WHERE in_cycle
GROUP BY unidade_sigla
