-- uses: coalition_dimension, missing_tokens
SELECT id, if(list_contains(tokens, COLUMNS('coligacao')), NULL, COLUMNS('coligacao'))
FROM (SELECT *, (FROM missing_tokens) AS tokens FROM coalition_dimension)
