WITH cells AS {{summary_cells}}
SELECT h.experiment_path, h.field_no::INT AS field_no, h.text AS field_name, nullif(v.text, '') AS field_text,
       CASE WHEN regexp_full_match(v.text, '-?[0-9]+(\.[0-9]+)?') THEN v.text::DOUBLE END AS field_number
FROM cells h
LEFT JOIN cells v ON v.experiment_path = h.experiment_path AND v.field_no = h.field_no AND v.record_no = 2
WHERE h.record_no = 1 AND h.experiment_path IN (SELECT experiment_path FROM cells WHERE record_no = 2)
