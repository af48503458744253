-- uses: good_pull_records
SELECT * EXCLUDE (response_id, place)
FROM good_pull_records
QUALIFY pull_date = max(pull_date) OVER ()
