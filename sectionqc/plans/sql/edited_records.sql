WITH valid AS (
    SELECT barcode, field_name, arg_max(coalesce(new_value, ''), edit_seq) AS text
    FROM tracker_edits
    WHERE coalesce(new_value, '') = '' OR CASE
        WHEN field_name = 'imaging_date'
            THEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND new_value >= '0001'
                 AND try_cast(new_value AS DATE) IS NOT NULL
        WHEN regexp_matches(field_name, '^n_genes$|_count$') THEN regexp_full_match(new_value, '[0-9]{1,18}')
        WHEN regexp_matches(field_name, 'density|_area$|_percent$') THEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]+)?')
        ELSE true END
    GROUP BY ALL
), changes AS (
    SELECT tracker_seq, map(list(field_name), list(text)) AS cells
    FROM valid JOIN {{leading_rows}} USING (barcode) GROUP BY ALL
)
SELECT tracker_seq, barcode,
       CASE WHEN cells[alias(COLUMNS(t.* EXCLUDE (tracker_seq, barcode)))] IS NULL
            THEN COLUMNS(t.* EXCLUDE (tracker_seq, barcode))
            ELSE cast_to_type(nullif(cells[alias(COLUMNS(t.* EXCLUDE (tracker_seq, barcode)))], ''),
                              COLUMNS(t.* EXCLUDE (tracker_seq, barcode))) END
FROM {{clean_tracker}} t LEFT JOIN changes USING (tracker_seq)
