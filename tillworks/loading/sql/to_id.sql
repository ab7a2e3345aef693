lambda cell: if(regexp_full_match(cell, '[0-9]+\.0+'), split_part(cell, '.', 1), cell)
