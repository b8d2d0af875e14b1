WITH records AS (FROM {{leading_rows}} UNION ALL BY NAME FROM {{clean_results}} WHERE barcode IS NOT NULL)
SELECT any_value(COLUMNS(* EXCLUDE (tracker_seq, run_seq)) ORDER BY run_seq NULLS FIRST),
       min(tracker_seq) AS tracker_seq, count(run_seq) AS n_runs
FROM records GROUP BY records.barcode
