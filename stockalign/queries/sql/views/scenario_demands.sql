-- The demands of the documented rules, of the same with depot 150 first, and of the legacy arithmetic.
WITH amounts AS (
    SELECT '100_FIRST' AS scenario, sku, lot, category,
           [withdraw_100, withdraw_150, withdraw_200, withdraw_400] AS amounts
    FROM regulation
    UNION ALL
    SELECT '150_FIRST', sku, lot, category,
           [withdraw_100 + withdraw_150 - from_150, from_150, withdraw_200, withdraw_400]
    FROM (
        SELECT *, CASE WHEN withdraw_150 IS NOT NULL THEN least(surplus, greatest(stock_150, 0)) END AS from_150
        FROM regulation
    )
    UNION ALL
    SELECT 'LEGACY', sku, lot, category, [withdraw_100, withdraw_150, withdraw_200, withdraw_400]
    FROM legacy_regulation
)
SELECT scenario, sku, lot, category, depot, sum(amount) AS demand
FROM (SELECT *, unnest(['100', '150', '200', '400']) AS depot, unnest(amounts) AS amount FROM amounts)
WHERE amount > 0
GROUP BY ALL
