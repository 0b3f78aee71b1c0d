-- uses: candidacy_pairs
SELECT * EXCLUDE (qtde_votos), sum(qtde_votos)::BIGINT AS total_votacao
FROM candidacy_pairs
WHERE COLUMNS(* EXCLUDE (num_titulo_eleitoral_candidato)) IS NOT NULL
GROUP BY ALL
