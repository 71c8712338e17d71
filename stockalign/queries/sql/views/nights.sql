SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS night
FROM (SELECT snapshot_date FROM erp_snapshot INTERSECT SELECT snapshot_date FROM wms_snapshot)
