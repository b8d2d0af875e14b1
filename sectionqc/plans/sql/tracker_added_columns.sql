SELECT tracker_seq, field_name, barcode, cell_value, edit_seq
FROM {{stream_tracker_edits}}
WHERE tracker_seq IS NOT NULL AND field_name NOT IN (SELECT column_name FROM (DESCRIBE qc_tracker))
