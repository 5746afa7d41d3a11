-- One row per archive article id: the earliest line, and how many rows were dropped.
SELECT _id, min(source_line) AS source_line, (count(*) - 1)::BIGINT AS dropped
FROM (SELECT source_line, CASE WHEN _id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE _id END AS _id FROM archive_rows)
WHERE _id IS NOT NULL GROUP BY _id
