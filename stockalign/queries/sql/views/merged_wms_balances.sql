SELECT
    site, sku, quality, lot,
    coalesce(sum(qty) FILTER (movement_id IS NULL), 0) AS opening_qty,
    count(movement_id) AS movement_count,
    coalesce(sum(qty), 0) AS qty
FROM (SELECT * FROM wms_units_on_hand UNION ALL BY NAME SELECT * FROM distinct_movements)
GROUP BY site, sku, quality, lot
