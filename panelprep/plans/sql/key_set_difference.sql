-- Store ids of table_a absent from table_b.
WITH sd AS (SELECT DISTINCT store_id FROM store_days WHERE store_id IS NOT NULL),
     hd AS (SELECT DISTINCT store_id FROM horizon_days WHERE store_id IS NOT NULL),
     sm AS (SELECT DISTINCT store_id FROM store_meta WHERE store_id IS NOT NULL)
SELECT 'store_days' AS table_a, 'store_meta' AS table_b, store_id FROM (SELECT store_id FROM sd EXCEPT SELECT store_id FROM sm)
UNION ALL
SELECT 'horizon_days' AS table_a, 'store_meta' AS table_b, store_id FROM (SELECT store_id FROM hd EXCEPT SELECT store_id FROM sm)
UNION ALL
SELECT 'store_meta' AS table_a, 'store_days' AS table_b, store_id FROM (SELECT store_id FROM sm EXCEPT SELECT store_id FROM sd)
