-- Every figure cell of the files that have Make and Model, with its month under both label mappings.
WITH cells AS (
    SELECT snapshot, file_path, row_no, label, coalesce(cells[place], '') AS cell,
           cells[list_position(header, 'Make')] AS make,
           cells[list_position(header, 'Model')] AS model,
           label.replace('-', ' ').replace('janv', 'Jan').replace('mars', 'Mar')
                .replace('juin', 'Jun').replace('juil', 'Jul') AS translated,
           translated.replace('févr', 'Feb').replace('avr', 'Apr').replace('mai', 'May')
                .replace('août', 'Aug').replace('sept', 'Sep').replace('déc', 'Dec') AS fully_translated
    FROM (
        SELECT *, unnest(header) AS label, generate_subscripts(header, 1) AS place
        FROM (
            SELECT snapshot, file_path, header, unnest(rows) AS cells, generate_subscripts(rows, 1)::INT AS row_no
            FROM {{sheet_rows}}
        )
    )
    WHERE list_has_all(header, ['Make', 'Model']) AND label NOT IN ('Make', 'Model', 'Logo')
)
SELECT snapshot, file_path, row_no, label, cell,
       if(translated SIMILAR TO '[A-Za-z]{3} +[0-9]{2}', try_strptime(translated, '%b %y')::DATE, NULL)
           AS sale_date,
       if(fully_translated SIMILAR TO '[A-Za-z]{3} +[0-9]{2}',
          try_strptime(fully_translated, '%b %y')::DATE, NULL) AS recovered_date,
       if(make IN ('', 'NA', 'N/A', 'null'), NULL, make) AS vehicle_make,
       if(model IN ('', 'NA', 'N/A', 'null'), NULL, model) AS vehicle_model,
       if(cell SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AND isfinite(try_cast(cell AS DOUBLE)),
          try_cast(cell AS DOUBLE), NULL) AS units_sold
FROM cells
