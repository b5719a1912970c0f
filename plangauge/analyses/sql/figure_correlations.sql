-- uses: unit_panel, hours_share
WITH figures (name) AS (
    VALUES ('concentracao_horas'), ('media_entregas'), ('media_nota_pe'), ('media_nota_pt'),
           ('score_atingimento_perc'), ('taxa_cumprimento_perc')
), readings AS (
    UNPIVOT (
        SELECT * EXCLUDE (regime_predominante)
        FROM unit_panel
        LEFT JOIN (
            SELECT unidade_sigla, max(proporcao_horas_perc) AS concentracao_horas
            FROM hours_share GROUP BY ALL
        ) USING (unidade_sigla)
    ) ON COLUMNS(* EXCLUDE unidade_sigla)
), hundredths (indicador_a, indicador_b, x, y) AS (
    SELECT a.name, b.name, (100 * one.value)::HUGEINT, (100 * other.value)::HUGEINT
    FROM figures AS a
    JOIN figures AS b ON a.name < b.name
    LEFT JOIN (readings AS one JOIN readings AS other USING (unidade_sigla))
      ON one.name = a.name AND other.name = b.name
)
SELECT indicador_a, indicador_b, count(x) AS total_unidades,
       (count(x) * sum(x * y) - sum(x) * sum(y))::DOUBLE / nullif(sqrt(
           (count(x) * sum(x * x) - sum(x) * sum(x))::DOUBLE
           * (count(x) * sum(y * y) - sum(y) * sum(y))::DOUBLE
       ), 0) AS correlacao
FROM hundredths
GROUP BY ALL
