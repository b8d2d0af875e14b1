-- Every field of the first two records of each well-quoted summary file.
WITH texts AS (
    SELECT file_path[:-21] AS experiment_path, regexp_replace(file_text, '^\x{FEFF}', '') AS text
    FROM bundle_files WHERE ends_with(file_path, '/metrics_summary.csv')
), tokens AS (
    SELECT experiment_path, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '(?s)"(?:[^"]|"")*"|\r?\n|[^",\r\n]+|.') AS found FROM texts)
), in_lines AS (
    SELECT *, sum((token IN (chr(10), chr(13) || chr(10)))::INT) OVER (PARTITION BY experiment_path ORDER BY place) AS line
    FROM tokens
), records AS (
    SELECT experiment_path, string_agg(token, '' ORDER BY place) AS record,
           row_number() OVER (PARTITION BY experiment_path ORDER BY line) AS record_no
    FROM in_lines WHERE token NOT IN (chr(10), chr(13) || chr(10))
    GROUP BY experiment_path, line
), fields AS (
    SELECT experiment_path, record_no, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM records WHERE record_no <= 2
    QUALIFY bool_and(regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))+')) OVER (PARTITION BY experiment_path)
)
SELECT experiment_path, record_no, generate_subscripts(raw, 1) AS field_no,
       unnest(list_transform(raw, lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))) AS text
FROM fields
