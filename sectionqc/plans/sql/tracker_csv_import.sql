WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
                  regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
                  lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM tracker_csv_lines
), lines AS (
    SELECT l.*, h.line_text AS header_text, h.fields AS names
    FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1 AND list_contains(h.fields, 'barcode')
    WHERE l.line_no <> 1 AND l.line_text <> ''
), texts AS (
    SELECT file_name, line_no, column_name, column_type,
           nullif(nullif(fields[list_position(names, column_name)], ''), 'nan') AS text
    FROM lines, (DESCRIBE SELECT * EXCLUDE (tracker_seq) FROM qc_tracker)
), checked AS (
    SELECT file_name, line_no, map(list(column_name), list(text)) AS cells,
           bool_and(text IS NULL OR CASE column_type
               WHEN 'BIGINT' THEN regexp_full_match(text, '[0-9]{1,18}(\.0)?')
               WHEN 'DOUBLE' THEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               WHEN 'DATE' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                                AND try_cast(text AS DATE) IS NOT NULL
               ELSE true END) AS is_readable
    FROM texts GROUP BY ALL
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN names IS NULL THEN 'bad_header' WHEN line_text = header_text THEN 'header'
                WHEN fields IS NULL OR len(fields) > len(names) THEN 'malformed'
                WHEN NOT is_readable THEN 'bad_value' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN cells END AS good
    FROM lines JOIN checked USING (file_name, line_no)
)
SELECT file_name, line_no, status,
       cast_to_type(good[alias(COLUMNS(t.* EXCLUDE (tracker_seq)))], COLUMNS(t.* EXCLUDE (tracker_seq)))
FROM judged LEFT JOIN qc_tracker t ON false
