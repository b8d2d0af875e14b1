WITH molecules AS (
    SELECT experiment_path, transcript_id, count(*) AS copies,
           any_value(CASE WHEN NOT coalesce(isfinite(x_um) AND isfinite(y_um), false) THEN 'position'
                          WHEN qv IS NULL OR isnan(qv) OR qv < 0 OR qv > 40 THEN 'quality'
                          WHEN is_gene IS NULL OR feature_name IS NULL OR feature_name = '' THEN 'feature' END) AS lacks
    FROM transcripts GROUP BY ALL
)
SELECT experiment_path, sum(copies)::BIGINT AS n_read, sum(copies - 1)::BIGINT AS n_repeated,
       count(*) FILTER (lacks = 'position') AS n_no_position, count(*) FILTER (lacks = 'quality') AS n_no_quality,
       count(*) FILTER (lacks = 'feature') AS n_no_feature, count(*) FILTER (lacks IS NULL) AS n_accepted
FROM molecules GROUP BY ALL
