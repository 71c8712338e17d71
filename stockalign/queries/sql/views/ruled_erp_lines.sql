SELECT
    sku, sku_erp, lot, depot, e.category AS loc,
    CASE WHEN e.category = 'STOCK' AND depot IN ('100', '150', '400')
           OR e.category IN ('NDISP', 'REJET') AND depot IN ('100', '400')
           OR e.category IN ('DEF', 'DES') AND depot = '200'
         THEN e.category ELSE 'UNMAPPED' END AS category,
    item_type, qty_erp
FROM erp_lines e
