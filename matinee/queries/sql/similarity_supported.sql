-- uses: similarity_msd
SELECT * FROM similarity_msd WHERE co_raters >= 20
