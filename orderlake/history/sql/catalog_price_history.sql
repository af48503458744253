-- uses: good_pull_records
WITH pulls AS (
    SELECT pull_date, row_number() OVER (ORDER BY pull_date) AS pull_no
    FROM (SELECT DISTINCT pull_date FROM good_pull_records)
), listed AS (
    SELECT * FROM good_pull_records JOIN pulls USING (pull_date)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, pull_date ORDER BY response_id DESC, place DESC) = 1
), runs AS (
    SELECT product_id, product_price, is_active, min(pull_date) AS valid_from, max(pull_no) AS last_no
    FROM (SELECT *, pull_no - row_number() OVER (
              PARTITION BY product_id, product_price, is_active ORDER BY pull_no) AS run
          FROM listed)
    GROUP BY product_id, product_price, is_active, run
)
SELECT product_id, valid_from, pull_date AS valid_to, product_price, is_active
FROM runs LEFT JOIN pulls ON pull_no = last_no + 1
