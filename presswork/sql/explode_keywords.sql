-- One row per keyword element with its 0-based position.
SELECT payload_id, doc_index, (i - 1)::INTEGER AS pos, _id, keywords[i].name AS name, keywords[i].value AS value,
       keywords[i].rank AS rank, keywords[i].major AS major
FROM (SELECT *, unnest(range(1, len(keywords) + 1)) AS i
      FROM (SELECT DISTINCT * FROM article_docs) WHERE _id IS NOT NULL AND len(keywords) > 0)
