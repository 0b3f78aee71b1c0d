-- uses: caps_and_votes
SELECT
    ano_eleicao, codigo_cargo, candidates,
    if(fits, COLUMNS(['slope', 'intercept', 'r_squared']), NULL)
FROM (
    SELECT
        ano_eleicao, codigo_cargo,
        count(*) AS candidates,
        count(*) >= 3 AND count(DISTINCT spending_cap) > 1 AND count(DISTINCT votes) > 1 AS fits,
        regr_slope(ln(votes), ln(spending_cap)) AS slope,
        regr_intercept(ln(votes), ln(spending_cap)) AS intercept,
        regr_r2(ln(votes), ln(spending_cap)) AS r_squared
    FROM caps_and_votes
    GROUP BY ALL
)
