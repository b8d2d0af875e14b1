WITH names AS (SELECT barcode AS name FROM qc_tracker WHERE barcode <> ''),
segments AS (
    SELECT metric, species, x, density, lead(x) OVER along AS next_x, lead(density) OVER along AS next_density
    FROM {{cohort_density_curves}}
    WINDOW along AS (PARTITION BY metric, species ORDER BY point_no)
)
SELECT tracker_seq, m.metric, n.barcode AS marker_label, v AS marker_value,
       if(m.species IN ('mouse', 'human', 'macaque', 'marmoset'), m.species, 'all') AS curve,
       density + coalesce((next_density - density) * (v - x) / (next_x - x), 0) AS curve_height
FROM {{metric_values}} m
LEFT JOIN {{parsed_names}} n ON n.name = m.barcode
ASOF LEFT JOIN segments s ON s.metric = m.metric AND s.species = m.species AND m.v >= s.x
WHERE m.metric <> 'filtered_transcript_count'
