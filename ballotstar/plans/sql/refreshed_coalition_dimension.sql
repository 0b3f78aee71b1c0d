-- Loading in batches gives the dimension of all rows together.
-- uses: coalition_dimension
SELECT * FROM coalition_dimension
