WITH with_panel AS (
    SELECT r.* REPLACE (coalesce(nullif(r.gene_panel, ''), d.gene_panel, '') AS gene_panel)
    FROM {{located_requests}} r LEFT JOIN {{metrics_panel_detect}} d ON d.experiment_path = r.experiment_path
)
SELECT request_id, experiment_id, experiment_path, barcode, gene_panel,
       coalesce(nullif(r.species, ''), p.species, '') AS species,
       (SELECT arg_min(nickname, (lookup_order, nickname)) FROM instruments WHERE contains(experiment_path, serial_no)) AS instrument,
       imaging_date
FROM with_panel r LEFT JOIN panels p ON p.panel = nullif(r.gene_panel, '')
