-- Every CSV file with the cells of its header and of its rows.
SELECT file_path, received_at, body, snapshot, grid[1] AS header, grid[2:] AS rows
FROM (
    SELECT *,
           regexp_replace(file_path, '/?[^/]*$', '') AS snapshot,
           string_split(replace(ltrim(body, chr(65279)), E'\r\n', E'\n'), E'\n') AS lines,
           [
               [
                   if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ]
               FOR line IN list_filter(lines, lambda text, place: place = 1 OR text <> '')
           ] AS grid
    FROM sheet_files
    WHERE file_path LIKE '%.csv'
)
