WITH masks AS (
    SELECT string_split(experiment_path, '/')[-1] AS folder, * FROM {{region_areas}}
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY experiment_path) = 1
), stored AS (
    SELECT tracker_seq, 0 AS priority, COLUMNS('_area$|_percent$') FROM {{clean_tracker}}
), offered AS (
    SELECT tracker_seq, 1 AS priority, m.* EXCLUDE (folder, experiment_path)
    FROM qc_tracker JOIN masks m ON folder = nullif(experiment_id, '')
), filled AS (
    SELECT tracker_seq, any_value(COLUMNS('_area$|_percent$') ORDER BY priority)
    FROM (FROM stored UNION ALL BY NAME FROM offered) GROUP BY tracker_seq
), before AS (SELECT tracker_seq, list_count([*COLUMNS('_area$|_percent$')]) AS n FROM stored),
after AS (SELECT *, list_count([*COLUMNS('_area$|_percent$')]) AS n FROM filled)
SELECT tracker_seq, t.barcode, after.* EXCLUDE (tracker_seq, n), (after.n - before.n)::INT AS n_filled
FROM after JOIN before USING (tracker_seq) JOIN qc_tracker t USING (tracker_seq)
