SELECT * FROM wms_rows WHERE NOT (lot IS NOT NULL AND quality = 'RET')
