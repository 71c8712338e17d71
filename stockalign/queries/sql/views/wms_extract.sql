SELECT site, sku, quality, lot, sum(qty) AS qty FROM wms_stock_rows GROUP BY ALL
