-- Duplicate primary-key values and orphan foreign-key values across the warehouse.
SELECT 'wh_article' AS table_name, '_id' AS column_name, _id AS key_value, 'duplicate_key' AS reason, count(*)::BIGINT AS row_count FROM wh_article WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1
UNION ALL SELECT 'wh_section', 'section_id', section_id::VARCHAR, 'duplicate_key', count(*) FROM wh_section WHERE section_id IS NOT NULL GROUP BY section_id HAVING count(*) > 1
UNION ALL SELECT 'wh_highlights', 'highlight_id', highlight_id::VARCHAR, 'duplicate_key', count(*) FROM wh_highlights WHERE highlight_id IS NOT NULL GROUP BY highlight_id HAVING count(*) > 1
UNION ALL SELECT 'wh_author', 'authorid', authorid, 'duplicate_key', count(*) FROM wh_author WHERE authorid IS NOT NULL GROUP BY authorid HAVING count(*) > 1
UNION ALL SELECT 'wh_keyword', 'keyword_id', keyword_id::VARCHAR, 'duplicate_key', count(*) FROM wh_keyword WHERE keyword_id IS NOT NULL GROUP BY keyword_id HAVING count(*) > 1
UNION ALL SELECT 'wh_fact_article', 'article_id', article_id, 'duplicate_key', count(*) FROM wh_fact_article WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL SELECT 'wh_article_author', 'articleid|authorid', articleid || '|' || authorid, 'duplicate_key', count(*) FROM wh_article_author WHERE articleid IS NOT NULL AND authorid IS NOT NULL GROUP BY articleid, authorid HAVING count(*) > 1
UNION ALL SELECT 'wh_article_keyword', 'article_id|keyword_id', article_id || '|' || keyword_id::VARCHAR, 'duplicate_key', count(*) FROM wh_article_keyword WHERE article_id IS NOT NULL AND keyword_id IS NOT NULL GROUP BY article_id, keyword_id HAVING count(*) > 1
UNION ALL SELECT 'wh_fact_article', 'article_id', article_id, 'missing_parent', count(*) FROM wh_fact_article f WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = f.article_id) GROUP BY article_id
UNION ALL SELECT 'wh_fact_article', 'section_id', section_id::VARCHAR, 'missing_parent', count(*) FROM wh_fact_article f WHERE section_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_section s WHERE s.section_id = f.section_id) GROUP BY section_id
UNION ALL SELECT 'wh_fact_article', 'highlight_id', highlight_id::VARCHAR, 'missing_parent', count(*) FROM wh_fact_article f WHERE highlight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_highlights h WHERE h.highlight_id = f.highlight_id) GROUP BY highlight_id
UNION ALL SELECT 'wh_article_author', 'articleid', articleid, 'missing_parent', count(*) FROM wh_article_author x WHERE articleid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x.articleid) GROUP BY articleid
UNION ALL SELECT 'wh_article_author', 'authorid', authorid, 'missing_parent', count(*) FROM wh_article_author x WHERE authorid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_author a WHERE a.authorid = x.authorid) GROUP BY authorid
UNION ALL SELECT 'wh_article_keyword', 'article_id', article_id, 'missing_parent', count(*) FROM wh_article_keyword x WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x.article_id) GROUP BY article_id
UNION ALL SELECT 'wh_article_keyword', 'keyword_id', keyword_id::VARCHAR, 'missing_parent', count(*) FROM wh_article_keyword x WHERE keyword_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_keyword k WHERE k.keyword_id = x.keyword_id) GROUP BY keyword_id
