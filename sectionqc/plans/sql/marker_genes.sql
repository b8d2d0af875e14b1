SELECT DISTINCT gene
FROM (SELECT unnest(value_json::JSON::VARCHAR[]) AS gene FROM qc_config WHERE setting = 'ventricle_genes_list')
WHERE gene IS NOT NULL
