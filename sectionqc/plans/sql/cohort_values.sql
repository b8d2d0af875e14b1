SELECT * FROM {{metric_values}} WHERE species IN ('mouse', 'human', 'macaque', 'marmoset')
