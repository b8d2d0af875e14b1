WITH detected AS (SELECT gene_panel, count(*) AS n_experiments FROM {{metrics_panel_detect}} GROUP BY ALL)
SELECT gene_panel,
       CASE WHEN gene_panel = '' THEN 'undetected' WHEN p.panel IS NULL THEN 'unknown' ELSE 'no_species' END AS reason,
       n_experiments,
       CASE WHEN gene_panel <> '' AND p.panel IS NULL THEN (
           SELECT min(o.panel) FROM panels o
           WHERE translate(trim(o.panel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               = translate(trim(gene_panel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) END AS near_match
FROM detected LEFT JOIN panels p ON p.panel = gene_panel
WHERE gene_panel = '' OR coalesce(p.species, '') = ''
