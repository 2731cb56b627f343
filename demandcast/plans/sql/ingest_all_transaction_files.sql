-- uses: ingest_transactions
SELECT 'raw_transactions' AS source, * FROM ingest_transactions
UNION ALL
SELECT 'raw_transactions_depot', internal_store_id::VARCHAR, internal_product_id::VARCHAR,
    reference_date::DATE, quantity
FROM raw_transactions_depot
WHERE internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
    AND reference_date IS NOT NULL AND isfinite(quantity)
