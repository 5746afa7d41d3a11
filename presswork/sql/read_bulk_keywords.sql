-- Bulk keyword rows without header lines, numeric fields typed.
SELECT try_cast(keyword_id AS BIGINT) AS keyword_id, keyword_name, keyword_value,
       try_cast(keyword_rank AS INTEGER) AS keyword_rank, major, article_id
FROM import_keyword
WHERE NOT (keyword_id = 'keyword_id' AND keyword_name = 'keyword_name' AND keyword_value = 'keyword_value'
           AND keyword_rank = 'keyword_rank' AND major = 'major' AND article_id = 'article_id')
