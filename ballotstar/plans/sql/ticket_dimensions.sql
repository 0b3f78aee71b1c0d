-- uses: party_dimension, coalition_dimension, races_in_key_order
SELECT 'dim_party' AS dimension, * FROM party_dimension
UNION ALL BY NAME
SELECT 'dim_coalition' AS dimension, * FROM coalition_dimension
UNION ALL BY NAME
SELECT 'dim_race' AS dimension, * RENAME (position AS id) FROM races_in_key_order
