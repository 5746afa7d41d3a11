-- Stored article rows per UTC publication month.
SELECT strftime(pub_date AT TIME ZONE 'UTC', '%Y-%m') AS publication_month,
       count(*)::BIGINT AS num_articles
FROM wh_article
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
