-- uses: person_runs
WITH runs AS (
    FROM person_runs WHERE sigla_ue IS NOT NULL
), followed AS (
    SELECT
        h.person, h.ano_eleicao, h.sigla_ue, h.codigo_cargo,
        bool_or(n.sigla_ue = h.sigla_ue AND n.codigo_cargo = h.codigo_cargo) AS same_seat,
        bool_or(n.sigla_ue = h.sigla_ue AND n.codigo_cargo = h.codigo_cargo AND n.won) AS kept_seat
    FROM runs h
    LEFT JOIN runs n ON n.person = h.person AND n.y = h.y + 4
    WHERE h.won
    GROUP BY ALL
)
SELECT
    ano_eleicao, codigo_cargo,
    count(*) AS holders,
    count(*) FILTER (same_seat) AS ran_again,
    count(*) FILTER (kept_seat) AS reelected,
    count(*) FILTER (NOT same_seat) AS ran_elsewhere,
    reelected / nullif(ran_again, 0) AS reelection_rate
FROM followed
GROUP BY ano_eleicao, codigo_cargo
