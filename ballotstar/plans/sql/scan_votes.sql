-- uses: zone_sums
SELECT cod_mun_tse, nome_municipio, num_zona, numero_candidato, qtde_votos
FROM zone_sums
WHERE ano_eleicao = '2014' AND codigo_cargo = '6' AND uf = 'DZ' AND num_turno = '1'
