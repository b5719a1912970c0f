WITH named AS (
    SELECT p.unidade_id, p.data_inicio::DATE AS inicio, progresso_esperado, progresso_realizado,
           coalesce(nullif(trim(descricao, ' '), ''), nullif(trim(descricao_entrega, ' '), ''))
               AS title
    FROM planos_entregas_entregas AS d JOIN planos_entregas AS p ON p.id = d.plano_entrega_id
    WHERE d.deleted_at IS NULL AND p.deleted_at IS NULL AND progresso_esperado > 0
), editions AS (
    SELECT unidade_id, lower(strip_accents(title)) AS series, inicio, min(title) AS least_title,
           count(*) AS n, sum(progresso_esperado)::DECIMAL(18, 2) AS planned,
           sum(ifnull(progresso_realizado, 0))::DECIMAL(18, 2) AS reached,
           sign(reached - planned) AS outcome
    FROM named
    WHERE title IS NOT NULL AND unidade_id IS NOT NULL AND inicio IS NOT NULL
    GROUP BY unidade_id, series, inicio
), beside_the_others AS (
    SELECT e.unidade_id, e.inicio, e.n, e.planned, e.reached, e.outcome,
           min(other.least_title) AS nome_entrega,
           list(other.inicio) FILTER (other.inicio <= e.inicio) AS so_far,
           max(other.inicio) FILTER (other.inicio < e.inicio AND other.outcome <> e.outcome)
               AS last_unlike,
           arg_max(other.planned, other.inicio) FILTER (other.inicio < e.inicio) AS meta_anterior
    FROM editions AS e JOIN editions AS other USING (unidade_id, series)
    GROUP BY e.unidade_id, series, e.inicio, e.n, e.planned, e.reached, e.outcome
    HAVING count(*) > 1
)
SELECT unidade_id, nome_entrega, inicio, n AS total_entregas, planned AS meta_planejada,
       reached AS meta_executada,
       ['Subexecutada', 'No alvo', 'Superexecutada'][outcome + 2] AS resultado,
       len([day FOR day IN so_far IF last_unlike IS NULL OR day > last_unlike]) AS sequencia,
       meta_anterior
FROM beside_the_others
