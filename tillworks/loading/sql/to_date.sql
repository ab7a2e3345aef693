lambda cell: CASE
    WHEN regexp_full_match(
        cell,
        '(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)'
        || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
    ) AND NOT contains(cell, '0000')
    THEN if(
        regexp_matches(cell, '^\d{4}'),
        try_strptime(regexp_extract(cell, '^[^ T]+'), '%Y-%m-%d'),
        try_strptime(replace(regexp_extract(cell, '^[^ T]+'), '/', '-'), '%d-%m-%Y')
    )::DATE
END
