-- Closed rows and those reporting sales or customers (a null counts as a violation).
SELECT count(*) AS closed_rows,
       CAST(count(*) FILTER (WHERE sales IS NULL OR sales <> 0) AS BIGINT) AS sales_violations,
       CAST(count(*) FILTER (WHERE customers IS NULL OR customers <> 0) AS BIGINT) AS customers_violations
FROM store_days WHERE open = 0
