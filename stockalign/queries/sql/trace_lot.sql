SELECT * FROM trace_rows WHERE lot = 'INIT-0001'
