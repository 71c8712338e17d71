SELECT line_id, status, depot, item, loc, lot, units FROM checked_uploads
