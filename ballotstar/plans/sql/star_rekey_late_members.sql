WITH contacts AS (
    SELECT
        row_number() OVER (ORDER BY cpf_candidato, email_candidato) AS id,
        cpf_candidato,
        bool_or(ano_eleicao < '2008') AS early
    FROM candidates
    WHERE cpf_candidato IS NOT NULL AND email_candidato IS NOT NULL
    GROUP BY cpf_candidato, email_candidato
), parties AS (
    SELECT row_number() OVER (ORDER BY numero_partido, sigla_partido) AS id, numero_partido
    FROM candidates
    WHERE numero_partido IS NOT NULL AND sigla_partido IS NOT NULL
    GROUP BY numero_partido, sigla_partido
)
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, id_dim_contact, id_dim_party,
    coalesce(ano_eleicao < '2008' AND NOT early, false) AS late
FROM candidates
LEFT JOIN (
    SELECT cpf_candidato, max(id) AS id_dim_contact, bool_or(early) AS early
    FROM contacts
    GROUP BY ALL
) USING (cpf_candidato)
LEFT JOIN (
    SELECT numero_partido, max(id) AS id_dim_party FROM parties GROUP BY ALL
) USING (numero_partido)
