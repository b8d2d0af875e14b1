WITH classes AS (
    SELECT tracker_seq, barcode, total_area,
           unnest([damage_area, transcripts_area, detachment_area, ventricle_area]) AS area,
           unnest([damage_percent, transcripts_percent, detachment_percent, ventricle_percent]) AS share
    FROM qc_tracker
)
SELECT tracker_seq, 'percent_range' AS rule_name, barcode FROM classes WHERE isfinite(share) AND share NOT BETWEEN 0 AND 100
UNION
SELECT tracker_seq, 'percent_area', barcode FROM classes
WHERE isfinite(share + area + total_area) AND total_area > 0 AND abs(share - 100 * area / total_area) > 0.01
UNION
SELECT tracker_seq, 'area_sum', barcode
FROM (SELECT *, damage_area + transcripts_area + detachment_area + ventricle_area - total_area AS excess FROM qc_tracker)
WHERE isfinite(excess) AND excess > 0.5
UNION
SELECT tracker_seq, 'on_tissue', barcode FROM qc_tracker WHERE on_tissue_transcript_count > filtered_transcript_count
UNION
SELECT tracker_seq, 'per_gene', barcode FROM qc_tracker
WHERE n_genes > 0 AND isfinite(transcript_density_um2 + transcript_density_um2_per_gene)
  AND abs(transcript_density_um2_per_gene - transcript_density_um2 / n_genes) > abs(transcript_density_um2 / n_genes) / 1000
