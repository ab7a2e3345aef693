lambda cell: CASE
    WHEN cell IS NULL THEN 0
    WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.0+)?')
    THEN try_cast(split_part(cell, '.', 1) AS INT)
END
