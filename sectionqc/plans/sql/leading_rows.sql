-- The first tracker row of each barcode.
SELECT * FROM {{clean_tracker}}
WHERE barcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY tracker_seq) = 1
