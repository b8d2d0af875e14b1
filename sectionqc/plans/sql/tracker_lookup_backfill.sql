WITH found AS (
    SELECT t.*, nullif(p.species, '') AS listed_species,
           (SELECT nullif(arg_min(nickname, (lookup_order, nickname)), '') FROM instruments
            WHERE contains(experiment_id, serial_no)) AS listed_instrument
    FROM {{clean_tracker}} t LEFT JOIN panels p ON p.panel = t.gene_panel
)
SELECT tracker_seq, barcode, coalesce(f.species, listed_species) AS species,
       coalesce(f.instrument, listed_instrument) AS instrument,
       f.species IS NULL AND listed_species IS NOT NULL AS species_filled,
       f.instrument IS NULL AND listed_instrument IS NOT NULL AS instrument_filled
FROM found f
