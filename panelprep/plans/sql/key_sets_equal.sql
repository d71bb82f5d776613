-- Whether each pair of tables holds the same store ids.
WITH sd AS (SELECT DISTINCT store_id FROM store_days WHERE store_id IS NOT NULL),
     hd AS (SELECT DISTINCT store_id FROM horizon_days WHERE store_id IS NOT NULL),
     sm AS (SELECT DISTINCT store_id FROM store_meta WHERE store_id IS NOT NULL)
SELECT 'store_days' AS table_a, 'horizon_days' AS table_b, only_a, only_b, only_a = 0 AND only_b = 0 AS equal
FROM (SELECT (SELECT count(*) FROM (SELECT store_id FROM sd EXCEPT SELECT store_id FROM hd)) AS only_a,
             (SELECT count(*) FROM (SELECT store_id FROM hd EXCEPT SELECT store_id FROM sd)) AS only_b)
UNION ALL
SELECT 'store_days' AS table_a, 'store_meta' AS table_b, only_a, only_b, only_a = 0 AND only_b = 0 AS equal
FROM (SELECT (SELECT count(*) FROM (SELECT store_id FROM sd EXCEPT SELECT store_id FROM sm)) AS only_a,
             (SELECT count(*) FROM (SELECT store_id FROM sm EXCEPT SELECT store_id FROM sd)) AS only_b)
UNION ALL
SELECT 'horizon_days' AS table_a, 'store_meta' AS table_b, only_a, only_b, only_a = 0 AND only_b = 0 AS equal
FROM (SELECT (SELECT count(*) FROM (SELECT store_id FROM hd EXCEPT SELECT store_id FROM sm)) AS only_a,
             (SELECT count(*) FROM (SELECT store_id FROM sm EXCEPT SELECT store_id FROM hd)) AS only_b)
