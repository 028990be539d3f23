SELECT rule_pos, reason, count_if(f) AS failing_rows, count_if(f AND e) AS also_failing_earlier
FROM (
  SELECT 1 AS rule_pos, 'Missing date' AS reason, date IS NULL AS f, false AS e FROM staged WHERE NOT malformed
  UNION ALL SELECT 2, 'Invalid date format', coalesce(NOT (date BETWEEN 100000 AND 999999), true), date IS NULL
    FROM staged WHERE NOT malformed
  UNION ALL SELECT 3, 'Invalid month', coalesce(NOT (date % 100 BETWEEN 1 AND 12), true),
    date IS NULL OR coalesce(NOT (date BETWEEN 100000 AND 999999), true) FROM staged WHERE NOT malformed
  UNION ALL SELECT 4, 'Missing item ID', item_id IS NULL,
    date IS NULL OR coalesce(NOT (date BETWEEN 100000 AND 999999), true) OR coalesce(NOT (date % 100 BETWEEN 1 AND 12), true)
    FROM staged WHERE NOT malformed
  UNION ALL SELECT 5, 'Missing or Empty description', item_desc IS NULL,
    date IS NULL OR coalesce(NOT (date BETWEEN 100000 AND 999999), true) OR coalesce(NOT (date % 100 BETWEEN 1 AND 12), true)
    OR item_id IS NULL FROM staged WHERE NOT malformed
  UNION ALL SELECT 6, 'Empty description after trimming', coalesce(NOT regexp_matches(item_desc,
      '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), true),
    date IS NULL OR coalesce(NOT (date BETWEEN 100000 AND 999999), true) OR coalesce(NOT (date % 100 BETWEEN 1 AND 12), true)
    OR item_id IS NULL OR item_desc IS NULL FROM staged WHERE NOT malformed
  UNION ALL SELECT 7, 'Invalid index value', item_index IS NULL OR NOT (item_index > 0),
    date IS NULL OR coalesce(NOT (date BETWEEN 100000 AND 999999), true) OR coalesce(NOT (date % 100 BETWEEN 1 AND 12), true)
    OR item_id IS NULL OR item_desc IS NULL OR coalesce(NOT regexp_matches(item_desc,
      '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), true)
    FROM staged WHERE NOT malformed
) t
GROUP BY rule_pos, reason
