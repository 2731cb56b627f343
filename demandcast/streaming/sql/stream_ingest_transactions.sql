-- uses: sale_lines
SELECT store_id, product_id, day, qty, loaded_at FROM sale_lines
