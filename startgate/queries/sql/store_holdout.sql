-- uses: model_rows
SELECT * EXCLUDE (split) FROM model_rows WHERE split = 'holdout'
