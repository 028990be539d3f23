SELECT source_file, row_num,
  CASE WHEN reason IS NOT NULL THEN reason
       WHEN isnan(item_index) OR isinf(item_index) THEN 'Index not finite'
       WHEN regexp_matches(item_desc,
         '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')
         THEN 'Description has surrounding white space'
       WHEN row_number() OVER (PARTITION BY date, item_id, (reason IS NULL AND NOT (isnan(item_index) OR isinf(item_index))
         AND NOT regexp_matches(item_desc,
         '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))
         ORDER BY source_file, row_num) > 1 THEN 'Duplicate entries'
  END AS reason
FROM tagged WHERE NOT malformed
