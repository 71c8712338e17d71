SELECT depot, po FROM erp_po WHERE depot = '150'
