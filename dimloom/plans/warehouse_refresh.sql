-- with: warehouse_counts
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows FROM warehouse_counts
