SELECT nullif(COLUMNS(*), '') AS "\0" FROM raw_reviews
