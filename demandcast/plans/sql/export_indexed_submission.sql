-- uses: usable_partner_rows
SELECT model, step AS semana, store_id AS pdv, product_id AS produto,
    round_even(greatest(y_pred, 0), 0)::BIGINT AS quantidade
FROM usable_partner_rows
