-- Fact rows with an article id per section name.
SELECT s.section_name, count(f.article_id)::BIGINT AS article_count
FROM wh_section s JOIN wh_fact_article f ON s.section_id = f.section_id
GROUP BY 1
