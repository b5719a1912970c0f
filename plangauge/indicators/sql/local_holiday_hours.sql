-- uses: worked_days, delivery_links
WITH days_off AS (
    SELECT DISTINCT days.unidade_id, worked_on
    FROM (SELECT DISTINCT unidade_id, worked_on FROM worked_days WHERE year(worked_on) = 2025) AS days
    JOIN feriados AS f ON strftime(data_feriado, '%m-%d') = strftime(worked_on, '%m-%d')
    LEFT JOIN unidades_cidades AS place ON place.unidade_id = days.unidade_id
    LEFT JOIN cidades AS city ON city.id = place.cidade_id
    WHERE f.deleted_at IS NULL
      AND (feriado_movel IS NOT TRUE OR data_feriado::DATE = worked_on)
      AND (abrangencia = 'NACIONAL'
           OR abrangencia = 'ESTADUAL' AND f.uf = city.uf
           OR abrangencia = 'MUNICIPAL' AND f.cidade_id = place.cidade_id)
),
plans AS (
    SELECT plan_id, w.unidade_id, unidade_sigla,
           8 * count(*) AS standard, 8 * (count(*) - count(days_off.worked_on)) AS at_home
    FROM worked_days AS w
    LEFT JOIN days_off
      ON days_off.unidade_id IS NOT DISTINCT FROM w.unidade_id AND days_off.worked_on = w.worked_on
    WHERE year(w.worked_on) = 2025
    GROUP BY ALL
)
SELECT unidade_id, unidade_sigla, id_entrega,
       round(sum(standard * fraction), 2)::DOUBLE AS horas_padrao,
       round(sum(at_home * fraction), 2)::DOUBLE AS horas_locais
FROM plans JOIN delivery_links USING (plan_id)
GROUP BY ALL
