-- uses: january
WITH smoothed AS (
    SELECT entry_id, semana AS week, pdv, produto,
        avg(quantidade) OVER (
            PARTITION BY pdv, produto ORDER BY semana, entry_id ROWS 3 PRECEDING
        ) AS level
    FROM weekly_plans
    WHERE semana IS NOT NULL AND pdv IS NOT NULL AND produto IS NOT NULL AND isfinite(quantidade)
)
SELECT entry_id, step AS semana, pdv, produto, round_even(greatest(level, 0), 0)::BIGINT AS quantidade
FROM smoothed JOIN january USING (week)
