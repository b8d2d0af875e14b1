WITH cells AS (
    UNPIVOT (SELECT tracker_seq, COLUMNS(* EXCLUDE (tracker_seq)) IS NULL FROM {{clean_tracker}})
    ON COLUMNS(* EXCLUDE (tracker_seq)) INTO NAME field_name VALUE is_empty
), offered AS (
    UNPIVOT (SELECT h.tracker_seq, bool_or(COLUMNS(r.* EXCLUDE (run_seq)) IS NOT NULL)
             FROM {{clean_results}} r JOIN {{leading_rows}} h ON h.barcode = r.barcode GROUP BY h.tracker_seq)
    ON COLUMNS(* EXCLUDE (tracker_seq)) INTO NAME field_name VALUE is_offered
)
SELECT coalesce(qc_version, '') AS qc_version, field_name, count(*) AS n_rows,
       count(*) FILTER (is_empty) AS n_empty, count(*) FILTER (is_empty AND is_offered) AS n_fillable
FROM cells JOIN qc_tracker USING (tracker_seq) LEFT JOIN offered USING (tracker_seq, field_name)
GROUP BY 1, 2
