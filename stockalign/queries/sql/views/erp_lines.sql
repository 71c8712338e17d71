SELECT
    CASE WHEN trim(e.alias_sku, blanks) IN placeholders THEN coalesce(trim(e.item, blanks), 'None')
         ELSE trim(e.alias_sku, blanks) END AS sku,
    coalesce(trim(e.item, blanks), 'None') AS sku_erp,
    CASE WHEN trim(e.lot, blanks) NOT IN placeholders THEN trim(e.lot, blanks) END AS lot,
    trim(e.depot, blanks) AS depot,
    coalesce(trim(e.loc, blanks), 'None') AS category,
    coalesce(trim(e.item_type, blanks), 'None') AS item_type,
    coalesce(e.qty, 0) AS qty_erp
FROM erp_extract e CROSS JOIN cleaning
