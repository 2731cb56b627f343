-- uses: sale_lines
SELECT store_id, product_id, day, qty FROM sale_lines
