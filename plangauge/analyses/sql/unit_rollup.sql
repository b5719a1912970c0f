-- uses: staffed_plans, described_deliveries
WITH RECURSIVE branch (head, member) AS (
    SELECT id, id FROM unidades
    UNION
    SELECT head, id FROM branch JOIN unidades ON unidade_pai_id = member
), branch_deliveries AS (
    SELECT head, complete
    FROM branch
    JOIN planos_entregas AS p ON p.unidade_id = member
    JOIN described_deliveries ON plano_entrega_id = p.id
    WHERE delivery_active AND eligible AND p.deleted_at IS NULL
      AND year(p.data_inicio) <= 2025 AND year(p.data_fim) >= 2025
)
SELECT *, (20000 * total_concluidas + total_no_ciclo) // nullif(2 * total_no_ciclo, 0) / 100
              AS taxa_cumprimento_perc
FROM (
    SELECT u.id AS unidade_id, u.sigla AS unidade_sigla,
           (SELECT count(*) FROM branch WHERE head = u.id) AS total_unidades,
           (SELECT count(DISTINCT id_servidor) FROM branch, staffed_plans AS s
            WHERE head = u.id AND s.unidade_id = member) AS total_servidores,
           (SELECT count(*) FROM branch_deliveries WHERE head = u.id) AS total_no_ciclo,
           (SELECT count(*) FROM branch_deliveries WHERE head = u.id AND complete)
               AS total_concluidas
    FROM unidades AS u
)
