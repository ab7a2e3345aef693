lambda cell: CASE
    WHEN regexp_full_match(cell, $decimal_number) AND isfinite(try_cast(cell AS DOUBLE))
    THEN try_cast(cell AS DOUBLE)
END
