SELECT row_number() OVER (ORDER BY first_seq) AS row_no, * EXCLUDE (first_seq)
FROM (SELECT min(tracker_seq) AS first_seq, * EXCLUDE (tracker_seq) FROM {{clean_tracker}} GROUP BY ALL)
