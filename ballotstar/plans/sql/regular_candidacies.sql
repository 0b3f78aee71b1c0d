-- uses: election_calendar
SELECT * EXCLUDE (data_geracao, hora_geracao)
FROM candidates
SEMI JOIN election_calendar USING (ano_eleicao, codigo_cargo)
