-- The converted records of the catalog pulls in which nothing went wrong.
WITH responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM catalog_responses
), records AS (
    SELECT pull_date, response_id,
           unnest(json_extract(document, '$[*]')) AS record,
           generate_subscripts(json_extract(document, '$[*]'), 1) AS place
    FROM responses
), converted AS (
    SELECT pull_date, response_id, place,
           try_cast(regexp_extract(record ->> 'product_id', '^[+-]?\d+(\.0+)?$') AS BIGINT) AS product_id,
           trim(record ->> 'product_name', ' ') AS product_name,
           trim(record ->> 'category', ' ') AS category,
           try_cast(regexp_extract(trim(record ->> 'price', ' '), '^[+-]?\d+(\.\d+)?$')
               AS DECIMAL(12, 2)) AS product_price,
           CASE WHEN lower(trim(record ->> 'active', ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(trim(record ->> 'active', ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
           END AS is_active,
           json_type(record) != 'OBJECT'
               OR (product_id IS NULL AND (record ->> 'product_id') IS NOT NULL)
               OR (product_price IS NULL AND trim(record ->> 'price', ' ') != '')
               OR (is_active IS NULL AND (record ->> 'active') IS NOT NULL) AS is_bad
    FROM records
)
SELECT * EXCLUDE (is_bad)
FROM converted
WHERE pull_date NOT IN (SELECT pull_date FROM converted WHERE is_bad)
  AND pull_date NOT IN (
      SELECT pull_date FROM responses
      WHERE (http_status < 400 AND json_type(document) = 'ARRAY') IS NOT TRUE)
