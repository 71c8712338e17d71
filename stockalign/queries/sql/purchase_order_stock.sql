WITH numbers AS (
    SELECT trim(po, blanks) AS lot, bool_or(po = trim(po, blanks)) AS flaggable
    FROM erp_po CROSS JOIN cleaning
    WHERE depot = '150' AND trim(po, blanks) NOT IN placeholders
    GROUP BY ALL
), booked AS (
    SELECT lot, count(DISTINCT sku) AS skus, sum(qty_erp) AS qty,
           sum(qty_erp) FILTER (depot = '150') AS here, sum(qty_erp) FILTER (depot <> '150') AS elsewhere
    FROM erp_lines GROUP BY lot
), held AS (SELECT lot, sum(qty_wms) AS qty FROM wms_rows GROUP BY lot)
SELECT
    lot AS po, flaggable, coalesce(skus, 0) AS sku_count,
    coalesce(here, 0)::DOUBLE AS qty_150, coalesce(elsewhere, 0)::DOUBLE AS qty_elsewhere,
    coalesce(held.qty, 0)::DOUBLE AS qty_wms, (coalesce(held.qty, 0) - coalesce(booked.qty, 0))::DOUBLE AS gap
FROM numbers LEFT JOIN booked USING (lot) LEFT JOIN held USING (lot)
