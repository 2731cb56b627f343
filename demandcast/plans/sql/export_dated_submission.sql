SELECT semana AS Semana, nullif(pdv, '') AS PDV, nullif(produto, '') AS Produto,
    CASE WHEN isfinite(quantidade) THEN round_even(greatest(quantidade, 0), 0)::BIGINT END AS Quantidade
FROM weekly_plans
