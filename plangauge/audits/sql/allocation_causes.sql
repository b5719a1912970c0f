-- uses: year_hours, delivery_links
WITH links AS (
    SELECT *,
           row_number() OVER (PARTITION BY plan_id, id_entrega, link_active ORDER BY fraction DESC)
               AS nth
    FROM delivery_links
), plans AS (
    SELECT plan_id, unidade_sigla, available, capacity,
           ifnull(sum(fraction) FILTER (NOT link_active), 0) AS deleted,
           ifnull(sum(fraction) FILTER (link_active AND nth > 1), 0) AS repeated,
           ifnull(sum(fraction) FILTER (link_active AND nth = 1), 0) AS standing
    FROM year_hours LEFT JOIN links USING (plan_id)
    GROUP BY ALL
), units AS (
    SELECT unidade_sigla, capacity, sum(available * (deleted + repeated + standing)) AS total,
           sum(available * deleted) AS gone, sum(available * repeated) AS twice,
           sum(available * greatest(standing - 1, 0)) AS excess,
           sum(available * least(standing, 1)) AS sound,
           sum(if(standing > 0, 0, available)) AS idle
    FROM plans GROUP BY ALL
)
SELECT unidade_sigla, capacity::DOUBLE AS horas_disponiveis,
       round(total, 2)::DOUBLE AS horas_alocadas,
       round(gone, 2)::DOUBLE AS horas_vinculos_excluidos,
       round(twice, 2)::DOUBLE AS horas_vinculos_repetidos,
       round(excess, 2)::DOUBLE AS horas_acima_do_plano,
       round(sound, 2)::DOUBLE AS horas_corrigidas, idle::DOUBLE AS horas_sem_alocacao,
       sign(total) * (((20000 * abs(total))::BIGINT + capacity) // (2 * capacity)) / 100
           AS perc_alocado,
       sign(sound) * (((20000 * abs(sound))::BIGINT + capacity) // (2 * capacity)) / 100
           AS perc_corrigido
FROM units
