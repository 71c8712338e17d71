SELECT l.item, i.item_type, l.depot, l.loc, l.lot, sum(l.qty) AS qty, coalesce(a.alias_sku, 'N/A') AS alias_sku
FROM erp_stock_rows l
LEFT JOIN warehouse_aliases a ON a.item = l.item
LEFT JOIN erp_item i ON i.item = l.item
WHERE l.depot NOT IN ('300', '301', '302')
GROUP BY l.item, i.item_type, l.depot, l.loc, l.lot, a.alias_sku
