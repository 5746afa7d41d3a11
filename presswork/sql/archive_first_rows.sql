-- The first five archive records in file order.
SELECT source_line, CASE WHEN _id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE _id END AS _id
FROM archive_rows ORDER BY source_line LIMIT 5
