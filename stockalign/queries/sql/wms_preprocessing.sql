SELECT * REPLACE (qty_wms::DOUBLE AS qty_wms) FROM wms_rows
