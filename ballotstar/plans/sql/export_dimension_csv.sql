-- uses: missing_tokens
SELECT id, if(list_contains(tokens, COLUMNS('candidato')), NULL, COLUMNS('candidato'))
FROM (SELECT *, (FROM missing_tokens) AS tokens FROM stored_people)
