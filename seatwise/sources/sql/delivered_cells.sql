-- One row per data line and declared column: the field's text, and whether the whole line is rejected.
WITH split AS (
    SELECT *,
           if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
              [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS fields
    FROM extract_lines
),
cells AS (
    SELECT line.source_name, line.line_id, column_name,
           line.fields[list_position(header.fields, column_name)] AS text,
           len(line.fields) = len(header.fields)
           AND len([name FOR name IN header.fields IF name = column_name]) = 1
           AND CASE
               WHEN text IS NULL OR column_type = 'VARCHAR' THEN true
               WHEN column_type = 'BIGINT' THEN regexp_full_match(text, '-?[0-9]+')
                   AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN column_type LIKE 'DECIMAL%' THEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
               WHEN text LIKE '0000%' THEN false
               WHEN column_type = 'DATE' THEN length(text) = 10 AND strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
               ELSE length(text) = 19 AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
           END AS is_sound
    FROM split line
    JOIN declared_columns USING (source_name)
    LEFT JOIN split header
           ON header.source_name = line.source_name AND header.file_name = line.file_name AND header.line_number = 1
    WHERE line.line_number <> 1 AND line.line_text <> ''
)
SELECT source_name, line_id, column_name, text,
       NOT bool_and(is_sound IS TRUE) OVER (PARTITION BY line_id) AS is_rejected
FROM cells
