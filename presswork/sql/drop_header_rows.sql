-- Bulk article rows except header lines stored as data.
SELECT article_id, _id FROM import_article
WHERE NOT (lead_paragraph IS NOT DISTINCT FROM 'lead_paragraph' AND web_url IS NOT DISTINCT FROM 'web_url')
