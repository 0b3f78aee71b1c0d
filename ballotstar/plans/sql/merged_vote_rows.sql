-- uses: section_sums
SELECT * FROM section_sums
