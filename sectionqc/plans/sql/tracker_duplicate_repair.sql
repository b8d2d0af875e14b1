WITH repaired AS (
    SELECT * REPLACE (if(regexp_full_match(barcode, '[0-9]{1,10}(\.0)?'), lpad(replace(barcode, '.0', ''), 10, '0'), barcode) AS barcode)
    FROM {{clean_tracker}}
)
SELECT any_value(COLUMNS(*) ORDER BY r.tracker_seq), count(*) AS merged_rows
FROM repaired r
GROUP BY r.barcode, r.experiment_id, if(r.barcode IS NULL OR r.experiment_id IS NULL, r.tracker_seq, NULL)
