-- The candidates rows whose voter id identifies a person.
-- uses: padded_candidates
SELECT
    *,
    num_titulo_eleitoral_candidato AS person,
    coalesce(cod_sit_tot_turno IN ('1', '2', '3'), false) AS won
FROM padded_candidates
WHERE regexp_full_match(num_titulo_eleitoral_candidato, '\d*[1-9]\d*')
