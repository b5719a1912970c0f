-- uses: unit_panel
SELECT regime_predominante, count(*) AS total_unidades,
       sum(taxa_cumprimento_perc::DECIMAL(18, 2))::DOUBLE / count(taxa_cumprimento_perc)
           AS media_cumprimento,
       sum(score_atingimento_perc::DECIMAL(18, 2))::DOUBLE / count(score_atingimento_perc)
           AS media_score,
       sum(media_entregas::DECIMAL(18, 2))::DOUBLE / count(media_entregas) AS media_carga,
       sum(media_nota_pt::DECIMAL(18, 2))::DOUBLE / count(media_nota_pt) AS media_nota
FROM unit_panel
WHERE regime_predominante IS NOT NULL
GROUP BY ALL
