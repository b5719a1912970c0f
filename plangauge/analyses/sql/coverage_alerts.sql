-- uses: cycle_figures
SELECT unidade_sigla, registered AS total_cadastradas, n AS total_no_ciclo,
       (20000 * (registered - n) + registered) // (2 * registered) / 100 AS perc_sem_meta,
       due_share AS proporcao_vence_no_periodo_perc,
       CASE WHEN perc_sem_meta <= 10 THEN 'Toleravel' WHEN perc_sem_meta <= 20 THEN 'Atencao'
            ELSE 'Alerta' END AS nivel_meta,
       (due_share < 60) IS TRUE AS ciclo_incompleto, n < 10 AS base_pequena
FROM cycle_figures
