-- uses: named_plans, regime_fill, regime_share
SELECT 'regimes_cadastrados' AS verificacao, count(*)::DOUBLE AS valor, valor > 0 AS ok
FROM tipos_modalidades
UNION ALL
SELECT 'perc_preenchido', perc_preenchido, (perc_preenchido >= 80) IS TRUE FROM regime_fill
UNION ALL
SELECT 'planos_no_periodo', count(*), count(*) > 0 FROM named_plans WHERE active AND in_period
UNION ALL
SELECT 'perc_nao_informado', ifnull(max(proporcao_perc), 0) AS unnamed, unnamed <= 10
FROM regime_share WHERE modalidade = 'N.I.'
