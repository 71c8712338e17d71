SELECT item, alias_sku, item_type, count(*) AS copies
FROM warehouse_aliases FULL JOIN erp_item USING (item)
WHERE item IS NOT NULL
GROUP BY ALL
