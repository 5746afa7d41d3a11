-- Stored article rows per exact type of material.
SELECT type_of_material, count(*)::BIGINT AS num_articles
FROM wh_article
GROUP BY 1
