SELECT DISTINCT trim(a.item, blanks) AS item, trim(a.alias_sku, blanks) AS alias_sku
FROM warehouse_aliases a CROSS JOIN cleaning
WHERE trim(a.item, blanks) NOT IN placeholders AND trim(a.alias_sku, blanks) NOT IN placeholders
