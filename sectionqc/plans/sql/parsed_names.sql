-- Folder, barcode, date and path of each distinct `name` in a relation called `names`.
WITH split AS (
    SELECT DISTINCT name, list_filter(string_split(name, '/'), lambda part: part NOT IN ('', '.')) AS parts
    FROM names
), folders AS (
    SELECT *, coalesce(parts[-1], '') AS folder FROM split
)
SELECT name, folder,
       coalesce(nullif(regexp_extract(folder, '__([^_]+(?:_[^_]+)*)__[0-9]{8}__[0-9]{6}(?:\z|__)', 1), ''), name) AS barcode,
       list_filter(
           list_transform(
               list_filter([regexp_extract(folder, '__([0-9]{8})__[0-9]{6}(?:\z|__)', 1)] || string_split(folder, '__'),
                           lambda piece: regexp_full_match(piece, '[0-9]{8}') AND piece >= '0001'),
               lambda piece: try_cast(piece[1:4] || '-' || piece[5:6] || '-' || piece[7:8] AS DATE)),
           lambda day: day IS NOT NULL)[1] AS imaging_date,
       '/' || coalesce(array_to_string(if(starts_with(name, '/'), parts, ['lab', 'output'] || parts), '/'), '') AS path
FROM folders
