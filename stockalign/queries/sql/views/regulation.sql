SELECT
    *,
    greatest(-gap, 0) AS surplus,
    CASE WHEN category IN ('STOCK', 'NDISP') AND item_type = 'A01'
         THEN least(surplus, greatest(stock_100, 0)) END AS withdraw_100,
    CASE WHEN category IN ('STOCK', 'NDISP') AND item_type = 'A01'
         THEN least(surplus - withdraw_100, greatest(stock_150, 0)) END AS withdraw_150,
    CASE WHEN category IN ('STOCK', 'NDISP') AND item_type = 'A06'
         THEN least(surplus, greatest(stock_400, 0)) END AS withdraw_400,
    CASE WHEN category IN ('DES', 'DEF') THEN least(surplus, greatest(stock_200, 0)) END AS withdraw_200,
    coalesce(withdraw_100 + withdraw_150, withdraw_400, withdraw_200, 0) AS withdraw_total
FROM key_reconciliation
