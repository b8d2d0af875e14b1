-- One row per tracker row and finite key metric.
SELECT * FROM (
    SELECT tracker_seq, barcode, species,
           unnest(['filtered_transcript_count', 'transcript_density_um2_per_gene', 'damage_percent', 'detachment_percent']) AS metric,
           unnest([filtered_transcript_count::DOUBLE, transcript_density_um2_per_gene, damage_percent, detachment_percent]) AS v
    FROM qc_tracker
) WHERE isfinite(v)
