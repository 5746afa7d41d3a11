-- Versions of every polled article in arrival order, compared field by field with the document before.
WITH d AS (SELECT DISTINCT * FROM article_docs WHERE _id IS NOT NULL),
p AS (SELECT _id, fetched_at, payload_id, doc_index,
        [to_json({'v': abstract}), to_json({'v': byline}), to_json({'v': document_type}), to_json({'v': headline}),
         to_json({'v': keywords}), to_json({'v': lead_paragraph}), to_json({'v': news_desk}),
         to_json({'v': print_page}), to_json({'v': print_section}), to_json({'v': pub_date}),
         to_json({'v': section_name}), to_json({'v': snippet}), to_json({'v': source}),
         to_json({'v': subsection_name}), to_json({'v': type_of_material}), to_json({'v': uri}),
         to_json({'v': web_url}), to_json({'v': word_count})] AS f,
        ['abstract', 'byline', 'document_type', 'headline', 'keywords', 'lead_paragraph', 'news_desk', 'print_page',
         'print_section', 'pub_date', 'section_name', 'snippet', 'source', 'subsection_name', 'type_of_material',
         'uri', 'web_url', 'word_count'] AS names FROM d),
l AS (SELECT *, lag(f) OVER w AS b FROM p WINDOW w AS (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index)),
c AS (SELECT *, CASE WHEN b IS NULL THEN [] ELSE [names[i] FOR i IN range(1, 19) IF f[i] <> b[i]] END AS ch FROM l),
r AS (SELECT *, sum(CASE WHEN b IS NULL OR len(ch) > 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index)::BIGINT AS revision FROM c),
v AS (SELECT _id, revision, min(fetched_at) AS valid_from, count(*) AS documents,
        arg_min(ch, (fetched_at, payload_id, doc_index)) AS changed_fields FROM r GROUP BY _id, revision)
SELECT _id, revision, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY revision) AS valid_to,
       documents, changed_fields FROM v
