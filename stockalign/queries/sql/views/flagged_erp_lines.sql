SELECT
    *,
    (depot = '400')::INT AS in_flagged_depot,
    coalesce(lot IN (SELECT po FROM erp_po WHERE erp_po.depot = '150'), false)::INT AS is_po_lot
FROM erp_lines
