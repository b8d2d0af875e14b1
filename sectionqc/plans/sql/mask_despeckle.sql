WITH bins AS (SELECT DISTINCT * FROM mask_bins),
majorities AS (
    SELECT experiment_path, bin_x + dx AS bin_x, bin_y + dy AS bin_y, mask_class AS winner
    FROM bins, {{neighbour_steps}} WHERE mask_class IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 6
)
SELECT experiment_path, bin_x, bin_y, mask_class, coalesce(winner, mask_class) AS cleaned_class,
       cleaned_class IS DISTINCT FROM mask_class AS changed
FROM bins LEFT JOIN majorities USING (experiment_path, bin_x, bin_y)
