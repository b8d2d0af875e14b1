WITH cells AS {{tracker_added_columns}},
header AS (
    SELECT coalesce(list(field_name ORDER BY first_set), []) AS added_names
    FROM (SELECT field_name, min(e.edit_seq) AS first_set
          FROM tracker_edits e JOIN cells USING (barcode, field_name) GROUP BY ALL)
), whole AS (
    SELECT r.*, added_names, [coalesce(added[name], '') FOR name IN added_names] AS added_values
    FROM {{edited_records}} r
    LEFT JOIN (SELECT tracker_seq, map(list(field_name), list(cell_value)) AS added FROM cells GROUP BY ALL)
        USING (tracker_seq), header
    WHERE tracker_seq IN (
        SELECT first_seq FROM (SELECT min(tracker_seq) AS first_seq, * EXCLUDE (tracker_seq)
                               FROM {{clean_tracker}} GROUP BY ALL))
)
SELECT row_number() OVER (ORDER BY first_seq) AS row_no, * EXCLUDE (first_seq)
FROM (SELECT min(tracker_seq) AS first_seq, * EXCLUDE (tracker_seq) FROM whole GROUP BY ALL)
