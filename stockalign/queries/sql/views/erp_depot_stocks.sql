SELECT
    sku, lot, category, item_type,
    sum(if(depot = '100', qty_erp, 0)) AS stock_100,
    sum(if(depot = '150', qty_erp, 0)) AS stock_150,
    sum(if(depot = '200', qty_erp, 0)) AS stock_200,
    sum(if(depot = '400', qty_erp, 0)) AS stock_400,
    bool_or(depot IN ('100', '150', '400')) AS is_reconciled,
    bool_or(depot IN ('100', '150', '200', '400')) AS is_regulated
FROM erp_lines
GROUP BY ALL
