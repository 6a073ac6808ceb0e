-- Trimmed text in lower case, but for its first character and each one after a plain space.
array_to_string(
    [CASE WHEN place = 1 OR trim($text)[place - 1] = ' ' THEN upper(lower(trim($text)[place]))
          ELSE lower(trim($text)[place]) END
     FOR place IN generate_series(1, length(trim($text)))], '')
