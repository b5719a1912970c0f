-- uses: regime_share, regime_share_by_unit, completion_rate, delivery_attainment, attainment_index
-- uses: deliveries_per_person, responsibility_size, planned_hours, hours_share
-- uses: mean_grades, inadequate_share, exceptional_share, grade_coherence
SELECT 'i01_regime_share' AS indicador, count(*) AS total_linhas, NULL::BIGINT AS total_siglas
FROM regime_share
UNION ALL
SELECT 'i01_regime_share_unit', count(*), count(DISTINCT unidade_sigla) FROM regime_share_by_unit
UNION ALL
SELECT 'i02_completion_rate', count(*), count(DISTINCT unidade_sigla) FROM completion_rate
UNION ALL
SELECT 'i03_delivery_attainment', count(*), count(DISTINCT unidade_sigla) FROM delivery_attainment
UNION ALL
SELECT 'i04_attainment_index', count(*), count(DISTINCT unidade_sigla) FROM attainment_index
UNION ALL
SELECT 'i05_deliveries_per_person', count(*), count(DISTINCT unidade_sigla)
FROM deliveries_per_person
UNION ALL
SELECT 'i06_responsibility_size', count(*), count(DISTINCT unidade_sigla) FROM responsibility_size
UNION ALL
SELECT 'i07_planned_hours', count(*), count(DISTINCT unidade_sigla) FROM planned_hours
UNION ALL
SELECT 'i08_hours_share', count(*), count(DISTINCT unidade_sigla) FROM hours_share
UNION ALL
SELECT 'i09_mean_grade', count(*), count(DISTINCT unidade_sigla) FROM mean_grades
UNION ALL
SELECT 'i10_inadequate_share', count(*), count(DISTINCT unidade_sigla) FROM inadequate_share
UNION ALL
SELECT 'i11_exceptional_share', count(*), count(DISTINCT unidade_sigla) FROM exceptional_share
UNION ALL
SELECT 'i12_pt_pe_coherence', count(*), count(DISTINCT unidade_sigla) FROM grade_coherence
