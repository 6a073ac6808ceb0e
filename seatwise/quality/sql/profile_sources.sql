SELECT source_name, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(raw) AS null_count,
       count(DISTINCT raw) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(raw) = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(raw) <> '' AND trim(raw) <> raw), NULL) AS padded_count,
       if(column_type = 'VARCHAR', max(length(raw)), NULL) AS max_length
FROM declared_columns NATURAL LEFT JOIN raw_cells cells
GROUP BY source_name, column_name, column_type
