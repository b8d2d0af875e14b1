WITH outcomes AS MATERIALIZED (
    SELECT b.*, b.request_id AS run_seq, if(status = 'ok' AND requested_at < '2025-01-01', 1, 2) AS attempt
    FROM {{qc_run_batch}} b JOIN run_requests r ON r.request_id = b.request_id
), after_first AS MATERIALIZED (
    WITH stored AS {{clean_tracker}},
    incoming AS (SELECT * FROM outcomes WHERE attempt = 1),
    numbers AS (SELECT coalesce(max(tracker_seq), 0) AS last_seq FROM qc_tracker)
    SELECT * FROM {{merged_tracker}}
), after_second AS (
    WITH stored AS (SELECT * FROM after_first),
    incoming AS (SELECT * FROM outcomes WHERE attempt = 2 AND status = 'ok'),
    numbers AS (
        SELECT coalesce(max(tracker_seq), 0) AS last_seq
        FROM (SELECT tracker_seq FROM qc_tracker UNION ALL SELECT tracker_seq FROM after_first)
    )
    SELECT * FROM {{merged_tracker}} QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY tracker_seq) = 1
)
SELECT o.request_id, o.barcode, o.status, o.attempt, t.tracker_seq, t.filtered_transcript_count, t.damage_percent
FROM outcomes o LEFT JOIN after_second t ON t.barcode = if(o.status = 'ok', o.barcode, NULL)
