-- The tracker `stored` after filling in `incoming` by run_seq; new rows follow `numbers.last_seq`.
WITH collapsed AS (SELECT min(tracker_seq) AS tracker_seq, * EXCLUDE (tracker_seq) FROM stored GROUP BY ALL),
heads AS (
    SELECT * FROM collapsed WHERE barcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY tracker_seq) = 1
), candidates AS (
    SELECT * FROM heads
    UNION ALL BY NAME
    SELECT run_seq, COLUMNS('^n_genes$|_date$|_count$'),
           nullif(COLUMNS('^(barcode|experiment_id|species|instrument|gene_panel|qc_version)$'), ''),
           CASE WHEN NOT isnan(COLUMNS('density|_area$|_percent$')) THEN COLUMNS('density|_area$|_percent$') END
    FROM incoming WHERE barcode <> ''
), filled AS (
    SELECT any_value(COLUMNS(*) ORDER BY run_seq NULLS FIRST) FROM candidates GROUP BY candidates.barcode
), together AS (
    SELECT * FROM collapsed WHERE tracker_seq NOT IN (SELECT tracker_seq FROM heads)
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_seq) REPLACE (coalesce(
        tracker_seq,
        (SELECT last_seq FROM numbers) + row_number() OVER (PARTITION BY tracker_seq IS NULL ORDER BY run_seq)
    ) AS tracker_seq)
    FROM filled
)
SELECT min(tracker_seq) AS tracker_seq, * EXCLUDE (tracker_seq) FROM together GROUP BY ALL
