-- uses: coalition_members
SELECT row_number() OVER (ORDER BY coalition_members) AS id, * FROM coalition_members
