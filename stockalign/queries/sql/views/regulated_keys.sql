SELECT sku, lot, category, sum(qty_wms) AS qty_wms FROM wms_rows GROUP BY ALL
