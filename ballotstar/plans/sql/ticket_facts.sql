-- uses: party_dimension, coalition_dimension, races_in_key_order
SELECT id_dim_party, id_dim_coalition, id_dim_race
FROM coalitions
NATURAL LEFT JOIN (SELECT numero_partido, max(id) AS id_dim_party FROM party_dimension GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT sequencial_coligacao, max(id) AS id_dim_coalition FROM coalition_dimension GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, max(position) AS id_dim_race
    FROM races_in_key_order
    GROUP BY ALL
)
