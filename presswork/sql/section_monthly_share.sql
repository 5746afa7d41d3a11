-- Distinct articles of each section name in a UTC month, and their share of the month's articles.
WITH r AS (
  SELECT strftime(a.pub_date, '%Y-%m') AS publication_month, s.section_name, a._id
  FROM wh_fact_article f JOIN wh_article a ON f.article_id = a._id JOIN wh_section s USING (section_id)
  WHERE a.pub_date IS NOT NULL),
m AS (SELECT publication_month, count(DISTINCT _id) AS month_articles FROM r GROUP BY 1)
SELECT publication_month, section_name, count(DISTINCT _id) AS num_articles, month_articles,
       count(DISTINCT _id) / month_articles AS share
FROM r JOIN m USING (publication_month) GROUP BY publication_month, section_name, month_articles
