SELECT DISTINCT * FROM wms_movement WHERE activity = 'ACT' AND stock_type IN ('020', '200')
