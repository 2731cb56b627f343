-- uses: ingest_transactions, ingest_stores, ingest_products
WITH profiles AS (
    SELECT 'transactions' AS table_name, count(*) AS n_rows,
        ['store_id', 'product_id', 'day', 'qty'] AS names,
        [count(store_id), count(product_id), count(day), count(qty)] AS filled,
        count(DISTINCT (day, store_id, product_id)) AS n_keys
    FROM ingest_transactions
    UNION ALL
    SELECT 'stores', count(*), ['store_id', 'store_category', 'premise', 'zipcode'],
        [count(store_id), count(store_category), count(premise), count(zipcode)],
        count(DISTINCT [store_id])
    FROM ingest_stores
    UNION ALL
    SELECT 'products', count(*), ['product_id', 'category'], [count(product_id), count(category)],
        count(DISTINCT [product_id])
    FROM ingest_products
), per_column AS (
    SELECT *, unnest(names) AS column_name, n_rows - unnest(filled) AS n_nulls FROM profiles
)
SELECT table_name, column_name, n_rows, len(names)::INTEGER AS n_columns, n_nulls,
    round_even(n_nulls * 10000 / nullif(n_rows, 0), 0) / 10000 AS null_fraction,
    n_rows - n_keys AS n_duplicates
FROM per_column
