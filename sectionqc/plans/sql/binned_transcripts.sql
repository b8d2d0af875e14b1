-- The filtered transcripts with their bin, which is null without a finite position.
SELECT *,
       CASE WHEN isfinite(x_um) AND isfinite(y_um) THEN floor(x_um / 10)::BIGINT END AS bin_x,
       CASE WHEN isfinite(x_um) AND isfinite(y_um) THEN floor(y_um / 10)::BIGINT END AS bin_y
FROM transcripts
WHERE is_gene AND qv >= 20 AND NOT isnan(qv)
