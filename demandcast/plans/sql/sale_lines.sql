-- The readable sale lines with their Monday week.
-- uses: parsed_transactions
SELECT store_id, product_id, day, qty, loaded_at, date_trunc('week', day)::DATE AS week
FROM parsed_transactions
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL AND qty IS NOT NULL
