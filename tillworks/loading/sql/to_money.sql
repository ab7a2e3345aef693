lambda cell: CASE
    WHEN cell IS NULL THEN 0
    WHEN regexp_full_match(cell, $decimal_number) THEN try_cast(cell AS DECIMAL(18, 4))
END
