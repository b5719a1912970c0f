WITH RECURSIVE descent AS (
    SELECT id, id AS raiz_id, 0 AS nivel, concat('/', ifnull(sigla, 'N.I.'), '/') AS caminho
    FROM unidades AS u
    WHERE NOT EXISTS (FROM unidades WHERE id = u.unidade_pai_id)
    UNION ALL
    SELECT u.id, raiz_id, nivel + 1, concat(caminho, ifnull(sigla, 'N.I.'), '/')
    FROM descent JOIN unidades AS u ON u.unidade_pai_id = descent.id
)
SELECT id AS unidade_id, raiz_id, nivel, caminho, raiz_id IS NULL AS em_ciclo
FROM unidades LEFT JOIN descent USING (id)
