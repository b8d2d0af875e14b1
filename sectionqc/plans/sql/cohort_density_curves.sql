WITH cohort AS {{cohort_values}},
extents AS (
    SELECT metric, species, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM cohort GROUP BY ALL HAVING min(v) < max(v)
), points AS (
    SELECT *, if(point_no = 199, high, low + (high - low) * point_no / 199) AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM extents)
), curves AS (
    SELECT metric, species, point_no, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN cohort USING (metric, species) GROUP BY ALL
)
SELECT metric, species, point_no, x, if(height < 1e-100, 0, height) AS density,
       upper(species[1]) || species[2:] AS label, coalesce(title, metric) AS title
FROM curves LEFT JOIN {{metric_titles}} USING (metric)
