SELECT * FROM wms_units_on_hand
