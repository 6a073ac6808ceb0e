SELECT relation, column_name, bad_value, count(*) AS occurrences FROM unlisted_values GROUP BY ALL
