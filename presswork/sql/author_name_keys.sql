-- A deterministic key per stored author name triple and its number of stored ids.
SELECT firstname, middlename, lastname, sha256(to_json([firstname, middlename, lastname])::VARCHAR) AS author_key,
       count(DISTINCT authorid)::BIGINT AS stored_ids
FROM wh_author GROUP BY firstname, middlename, lastname
