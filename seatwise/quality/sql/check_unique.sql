SELECT *, count(key_value) AS occurrences FROM checked_keys GROUP BY ALL HAVING occurrences > 1
