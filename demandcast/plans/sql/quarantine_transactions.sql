-- uses: parsed_transactions
SELECT internal_store_id, internal_product_id, transaction_date, quantity, loaded_at,
    store_id IS NULL AS bad_store, product_id IS NULL AS bad_product,
    day IS NULL AS bad_date, qty IS NULL AS bad_quantity
FROM parsed_transactions
WHERE bad_store OR bad_product OR bad_date OR bad_quantity
