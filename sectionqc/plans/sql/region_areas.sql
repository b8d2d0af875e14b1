SELECT experiment_path,
       100 * (count(*) FILTER (mask_class = 'damage'))::DOUBLE AS damage_area,
       100 * (count(*) FILTER (mask_class = 'transcripts'))::DOUBLE AS transcripts_area,
       100 * (count(*) FILTER (mask_class = 'detachment'))::DOUBLE AS detachment_area,
       100 * (count(*) FILTER (mask_class = 'ventricle'))::DOUBLE AS ventricle_area,
       100 * count(*)::DOUBLE AS total_area,
       100 * damage_area / total_area AS damage_percent,
       100 * transcripts_area / total_area AS transcripts_percent,
       100 * detachment_area / total_area AS detachment_percent,
       100 * ventricle_area / total_area AS ventricle_percent
FROM (SELECT DISTINCT * FROM mask_bins)
GROUP BY experiment_path
