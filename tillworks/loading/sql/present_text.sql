-- The table "cells", stripped and with missing cells null.
SELECT CASE WHEN COLUMNS(*) NOT IN ('', $missing_markers) THEN COLUMNS(*) END AS "\0"
FROM (SELECT regexp_replace(COLUMNS(*), $surrounding_white_space, '', 'g') AS "\0" FROM cells)
