SELECT * FROM wms_unit WHERE activity = 'ACT' AND stock_type IN ('020', '200')
