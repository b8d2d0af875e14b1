WITH stored AS {{clean_tracker}},
incoming AS (SELECT *, request_id AS run_seq FROM {{qc_run_batch}} WHERE status = 'ok'),
numbers AS (SELECT coalesce(max(tracker_seq), 0) AS last_seq FROM qc_tracker)
SELECT * FROM {{merged_tracker}}
