-- Rows and stores per day of delay between trading day and UTC load date.
SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS lag_days,
       count(*) AS n_rows, count(DISTINCT store_id) AS n_stores
FROM store_days GROUP BY 1
