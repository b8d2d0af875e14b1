SELECT unnest(map_keys(titles)) AS metric, unnest(map_values(titles)) AS title
FROM (SELECT value_json::JSON::MAP(VARCHAR, VARCHAR) AS titles FROM qc_config WHERE setting = 'title_dict')
