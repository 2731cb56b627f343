-- uses: weekly_sums
SELECT week, store_id, product_id, qty, n_rows FROM weekly_sums
