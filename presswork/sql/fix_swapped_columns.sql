-- Snippet and word count swapped back; the count read as digits with an optional '.0'.
SELECT article_id, word_count AS snippet,
       CASE WHEN regexp_full_match(snippet, '[0-9]+(\.0)?') THEN try_cast(regexp_extract(snippet, '^([0-9]+)', 1) AS INTEGER) END AS word_count
FROM import_article
