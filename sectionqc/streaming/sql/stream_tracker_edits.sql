SELECT barcode, field_name, tracker_seq, max(edit_seq) AS edit_seq,
       nullif(arg_max(coalesce(new_value, ''), edit_seq), '') AS cell_value, count(DISTINCT edit_seq) AS n_edits
FROM tracker_edits LEFT JOIN {{leading_rows}} USING (barcode)
GROUP BY 1, 2, 3
