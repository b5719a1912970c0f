-- Each sigla's rate, score and share of missing targets in every cycle of 2025.
-- uses: year_cycles, owned_deliveries
SELECT periodo, unidade_sigla, count(*) FILTER (eligible) AS n,
       (20000 * count(*) FILTER (eligible AND complete) + n) // nullif(2 * n, 0) / 100 AS rate,
       (sum(ratio) + 5000 * n) // nullif(10000 * n, 0) / 100 AS score,
       (20000 * (count(*) - n) + count(*)) // (2 * count(*)) / 100 AS missing_share
FROM owned_deliveries JOIN year_cycles ON first_day <= closes AND last_day >= opens
GROUP BY periodo, unidade_sigla
