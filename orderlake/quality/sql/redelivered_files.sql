-- uses: delivered_records
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS records
    FROM (SELECT DISTINCT file_name, record FROM delivered_records)
)
SELECT a.file_name AS first_file, b.file_name AS second_file, count(*) AS shared_records,
       a.records AS first_records, b.records AS second_records,
       count(*) = a.records AND count(*) = b.records AS same_content
FROM contents a JOIN contents b ON a.record = b.record AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.records, b.records
