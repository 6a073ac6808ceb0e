-- One row per data line, with its fields by column name. A rejected line has none.
SELECT source_name, line_id, is_rejected, map_from_entries(list((column_name, text)) FILTER (NOT is_rejected)) AS field
FROM delivered_cells
GROUP BY ALL
