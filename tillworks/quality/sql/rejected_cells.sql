SELECT table_name, column_name,
       [regexp_replace(first_cell, $surrounding_white_space, '', 'g')]
           .filter(lambda id: id NOT IN ('', $missing_markers)).apply($to_id)[1] AS row_id,
       cell AS raw_value,
       if(regexp_matches(column_name, '_date|dob'), 'bad_date', 'bad_number') AS reason
FROM ($extract_cells)
WHERE stripped NOT IN ('', $missing_markers) AND CASE
    WHEN reason = 'bad_date' THEN [stripped].apply($to_date)[1] IS NULL
    WHEN column_name ~ '.*(price|cost|amount)' THEN [stripped].apply($to_money)[1] IS NULL
    WHEN column_name = 'quantity' THEN [stripped].apply($to_quantity)[1] IS NULL
    WHEN column_name = 'rating' THEN [stripped].apply($to_rating)[1] IS NULL
END
