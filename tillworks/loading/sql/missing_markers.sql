-- The ways in which exporting programs spell a missing value.
'nan', 'NaN', '-nan', '-NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A',
'#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
