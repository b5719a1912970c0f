-- The monthly figures of 2025, from the rows that had been entered and not deleted by its end.
WITH unidades AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.unidades WHERE created_at IS NULL OR year(created_at) <= 2025
), planos_entregas AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.planos_entregas WHERE created_at IS NULL OR year(created_at) <= 2025
), planos_entregas_entregas AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.planos_entregas_entregas WHERE created_at IS NULL OR year(created_at) <= 2025
), planos_trabalhos AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.planos_trabalhos WHERE created_at IS NULL OR year(created_at) <= 2025
), planos_trabalhos_entregas AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.planos_trabalhos_entregas WHERE created_at IS NULL OR year(created_at) <= 2025
), planos_trabalhos_consolidacoes AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.planos_trabalhos_consolidacoes WHERE created_at IS NULL OR year(created_at) <= 2025
), avaliacoes AS (
    SELECT * REPLACE (if(year(deleted_at) <= 2025, deleted_at, NULL) AS deleted_at)
    FROM main.avaliacoes WHERE created_at IS NULL OR year(created_at) <= 2025
)
FROM (
-- includes: compare_periods
)
