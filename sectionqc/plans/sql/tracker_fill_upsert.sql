WITH stored AS {{clean_tracker}},
incoming AS (SELECT * FROM qc_results),
numbers AS (SELECT coalesce(max(tracker_seq), 0) AS last_seq FROM qc_tracker)
SELECT * FROM {{merged_tracker}}
