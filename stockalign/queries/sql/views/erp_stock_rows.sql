SELECT * FROM erp_location
