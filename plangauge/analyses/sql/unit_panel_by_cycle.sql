-- uses: year_cycles, assignments, execution_per_cycle, grades_per_cycle
WITH regimes AS (
    SELECT periodo, unidade_sigla, modalidade, count(DISTINCT id_servidor) AS people
    FROM staffed_plans JOIN year_cycles ON first_day <= closes AND last_day >= opens
    GROUP BY ALL
), main_regimes AS (
    SELECT periodo, unidade_sigla,
           first(modalidade ORDER BY people DESC, modalidade) AS regime_predominante,
           (20000 * max(people) + sum(people)) // (2 * sum(people)) / 100
               AS regime_predominante_perc
    FROM regimes GROUP BY ALL
), loads AS (
    SELECT periodo, unidade_sigla, count(DISTINCT id_servidor) AS people,
           (200 * count(DISTINCT (id_servidor, id_entrega)) + people) // (2 * people) / 100
               AS media_entregas
    FROM assignments JOIN year_cycles ON first_day <= closes AND last_day >= opens
    GROUP BY periodo, unidade_sigla
), panel AS (
    SELECT periodo, unidade_sigla, regime_predominante, regime_predominante_perc,
           rate AS taxa_cumprimento_perc, score AS score_atingimento_perc, media_entregas,
           work.mean AS media_nota_pt, work.low_share AS perc_inadequado,
           work.top_share AS perc_excepcional, unit.mean AS media_nota_pe,
           round(work.mean - unit.mean, 2) AS diferenca_direcional, place
    FROM main_regimes
    FULL JOIN (FROM execution_per_cycle WHERE n > 0) USING (periodo, unidade_sigla)
    LEFT JOIN loads USING (periodo, unidade_sigla)
    LEFT JOIN (FROM grades_per_cycle WHERE side = 'PT') AS work USING (periodo, unidade_sigla)
    LEFT JOIN (FROM grades_per_cycle WHERE side = 'PE') AS unit USING (periodo, unidade_sigla)
    JOIN year_cycles USING (periodo)
    WHERE unidade_sigla <> 'N.I.'
)
SELECT this.* EXCLUDE (place),
       round(this.taxa_cumprimento_perc - past.taxa_cumprimento_perc, 2) AS variacao_cumprimento,
       round(this.media_entregas - past.media_entregas, 2) AS variacao_entregas,
       round(this.media_nota_pt - past.media_nota_pt, 2) AS variacao_nota_pt
FROM panel AS this
LEFT JOIN panel AS past ON past.unidade_sigla = this.unidade_sigla AND past.place = this.place - 1
