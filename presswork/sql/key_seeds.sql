-- Row count and highest id of each numerically keyed table.
SELECT 'wh_section' AS table_name, count(*)::BIGINT AS row_count, coalesce(max(section_id), 0)::BIGINT AS max_id FROM wh_section
UNION ALL
SELECT 'wh_highlights', count(*)::BIGINT, coalesce(max(highlight_id), 0)::BIGINT FROM wh_highlights
UNION ALL
SELECT 'wh_keyword', count(*)::BIGINT, coalesce(max(keyword_id), 0)::BIGINT FROM wh_keyword
