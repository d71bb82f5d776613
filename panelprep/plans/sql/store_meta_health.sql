-- Distinct stores, null cells and repeated rows of the store table.
SELECT count(DISTINCT store_id) AS distinct_stores,
       CAST(coalesce(count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE store_type IS NULL) + count(*) FILTER (WHERE assortment IS NULL) + count(*) FILTER (WHERE (competition_distance IS NULL OR isnan(competition_distance))), 0) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_meta)) AS BIGINT) AS duplicate_rows
FROM store_meta
