SELECT min(tracker_seq) AS tracker_seq, * EXCLUDE (tracker_seq) FROM {{edited_records}} GROUP BY ALL
