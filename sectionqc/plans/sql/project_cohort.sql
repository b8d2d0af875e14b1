SELECT t.*, cell_value AS project
FROM {{clean_tracker}} t JOIN {{stream_tracker_edits}} e ON e.tracker_seq = t.tracker_seq
WHERE field_name = 'project' AND cell_value = 'lantern'
