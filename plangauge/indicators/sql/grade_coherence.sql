-- uses: grade_figures
SELECT unidade_id, work.unidade_sigla, work.unidade_nome,
       work.n AS total_avaliacoes_pt, work.mean AS media_nota_pt,
       unit.n AS total_avaliacoes_pe, unit.mean AS media_nota_pe,
       abs(round(work.mean - unit.mean, 2)) AS diferenca_absoluta,
       round(work.mean - unit.mean, 2) AS diferenca_direcional,
       if(diferenca_absoluta <= 1, 'Coerente',
          if(diferenca_absoluta <= 2, 'Divergencia moderada', 'Alta divergencia'))
           AS classificacao_coerencia,
       CASE sign(diferenca_direcional) WHEN 1 THEN 'PT > PE' WHEN -1 THEN 'PE > PT'
            ELSE 'Sem diferenca' END AS direcao_divergencia
FROM grade_figures AS work JOIN grade_figures AS unit USING (unidade_id)
WHERE work.side = 'PT' AND unit.side = 'PE'
