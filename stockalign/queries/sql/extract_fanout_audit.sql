WITH booked AS (
    SELECT
        item, coalesce(sum(qty), 0) AS qty,
        (SELECT count(*) FROM warehouse_aliases a WHERE a.item = l.item) AS alias_rows,
        (SELECT count(*) FROM erp_item i WHERE i.item = l.item) AS master_rows
    FROM erp_location l
    WHERE item IS NOT NULL AND depot NOT IN ('300', '301', '302')
    GROUP BY item
)
SELECT
    item, alias_rows, master_rows, greatest(alias_rows, 1) * greatest(master_rows, 1) AS copies,
    qty::DOUBLE AS booked_qty, (qty * (copies - 1))::DOUBLE AS phantom_qty
FROM booked
WHERE copies > 1
