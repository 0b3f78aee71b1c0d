-- uses: valid_votes
WITH presidential AS (
    FROM valid_votes
    WHERE codigo_cargo = '1' AND num_turno || uf || cod_mun_tse || num_zona || num_secao IS NOT NULL
), drawn AS (
    SELECT *, count(*) OVER stratum / ceil(count(*) OVER stratum / 10) AS weight
    FROM (
        SELECT DISTINCT ano_eleicao, num_turno, uf, cod_mun_tse, num_zona, num_secao
        FROM presidential
    )
    WINDOW stratum AS (PARTITION BY ano_eleicao, num_turno, uf)
    QUALIFY row_number() OVER (
        stratum ORDER BY sha256(cod_mun_tse || '|' || num_zona || '|' || num_secao)
    ) <= ceil(count(*) OVER stratum / 10)
)
SELECT
    * EXCLUDE (true_votes),
    projected_votes / sum(projected_votes) OVER election AS projected_share,
    true_votes / sum(true_votes) OVER election AS true_share
FROM (
    SELECT
        ano_eleicao, num_turno, numero_candidato,
        sum(if(weight IS NULL, 0, n))::BIGINT AS sampled_votes,
        coalesce(sum(n * weight), 0) AS projected_votes,
        sum(n) AS true_votes
    FROM presidential
    NATURAL LEFT JOIN drawn
    GROUP BY ALL
)
WINDOW election AS (PARTITION BY ano_eleicao, num_turno)
