unnest([unpack(alias(COLUMNS(*)))]) AS column_name, unnest([unpack(COLUMNS(*)::TEXT)]) AS cell,
#1 AS first_cell, true AS is_cell
