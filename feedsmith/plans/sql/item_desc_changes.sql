SELECT s.item_id, s.item_desc AS old_desc, b.item_desc AS new_desc,
  coalesce(lower(s.item_desc) = lower(b.item_desc), false) AS case_only,
  coalesce(regexp_replace(s.item_desc, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')
         = regexp_replace(b.item_desc, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), false) AS space_only
FROM stored_items s JOIN batch_items b ON s.item_id = b.item_id
WHERE s.item_desc IS DISTINCT FROM b.item_desc
