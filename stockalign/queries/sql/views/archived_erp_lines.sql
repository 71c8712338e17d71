SELECT
    e.snapshot_date,
    CASE WHEN trim(e.alias_sku, blanks) NOT IN placeholders THEN trim(e.alias_sku, blanks)
         ELSE coalesce(trim(e.item, blanks), 'None') END AS sku,
    coalesce(trim(e.item, blanks), 'None') AS sku_erp,
    CASE WHEN trim(e.lot, blanks) NOT IN placeholders THEN trim(e.lot, blanks) END AS lot,
    coalesce(trim(e.depot, blanks), 'None') AS depot,
    coalesce(trim(e.loc, blanks), 'None') AS category,
    coalesce(trim(e.item_type, blanks), 'None') AS item_type,
    coalesce(amount, 0) AS qty_erp
FROM erp_snapshot e CROSS JOIN cleaning
LEFT JOIN readable_quantities ON text = e.qty
