-- Shared prefix: data files, their header positions, typed lines, reasons and
-- the first valid occurrence of each (date, item_id).
data_files AS (
  SELECT file_id, path, file_name, archive_path, header
  FROM landed_files
  WHERE ends_with(lower(file_name), '.csv') OR ends_with(lower(file_name), '.xlsx')
),
header_lower AS (
  SELECT file_id, path, header, list_transform(header, lambda h: lower(h)) AS lh
  FROM data_files WHERE header IS NOT NULL
),
header_map AS (
  SELECT file_id, path, CAST(len(header) AS INTEGER) AS header_len,
    CAST(CASE WHEN coalesce(list_position(list_reverse(lh), 'index_date'), 0) > 0
         THEN len(lh) - list_position(list_reverse(lh), 'index_date') + 1 END AS INTEGER) AS date_pos,
    CAST(CASE WHEN coalesce(list_position(list_reverse(lh), 'item_id'), 0) > 0
         THEN len(lh) - list_position(list_reverse(lh), 'item_id') + 1 END AS INTEGER) AS item_id_pos,
    CAST(CASE WHEN coalesce(list_position(list_reverse(lh), 'item_desc'), 0) > 0
         THEN len(lh) - list_position(list_reverse(lh), 'item_desc') + 1 END AS INTEGER) AS item_desc_pos,
    CAST(CASE WHEN coalesce(list_position(list_reverse(lh), 'all_gm_index'), 0) > 0
         THEN len(lh) - list_position(list_reverse(lh), 'all_gm_index') + 1 END AS INTEGER) AS item_index_pos
  FROM header_lower
),
header_missing AS (
  SELECT *, list_filter(list_value(
      CASE WHEN date_pos IS NULL THEN 'INDEX_DATE' END,
      CASE WHEN item_id_pos IS NULL THEN 'ITEM_ID' END,
      CASE WHEN item_desc_pos IS NULL THEN 'ITEM_DESC' END,
      CASE WHEN item_index_pos IS NULL THEN 'ALL_GM_INDEX' END), lambda v: v IS NOT NULL) AS missing
  FROM header_map
),
readable AS (
  SELECT * FROM header_missing WHERE len(missing) = 0
),
staged AS (
  SELECT r.file_id, h.path AS source_file, r.row_num,
    len(r.cells) <> h.header_len AS malformed,
    CAST(len(r.cells) AS INTEGER) AS cell_count, h.header_len,
    CASE WHEN len(r.cells) = h.header_len AND regexp_full_match(r.cells[h.date_pos], '[+-]?[0-9]+')
         THEN TRY_CAST(r.cells[h.date_pos] AS BIGINT) END AS date,
    CASE WHEN len(r.cells) = h.header_len THEN r.cells[h.item_id_pos] END AS item_id,
    CASE WHEN len(r.cells) = h.header_len THEN r.cells[h.item_desc_pos] END AS item_desc,
    CASE WHEN len(r.cells) = h.header_len AND regexp_full_match(r.cells[h.item_index_pos],
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')
         THEN TRY_CAST(r.cells[h.item_index_pos] AS DOUBLE) END AS item_index
  FROM file_rows r JOIN readable h ON r.file_id = h.file_id
),
tagged AS (
  SELECT *,
    CASE WHEN malformed THEN 'Malformed row'
         WHEN date IS NULL THEN 'Missing date'
         WHEN NOT (date BETWEEN 100000 AND 999999) THEN 'Invalid date format'
         WHEN NOT (date % 100 BETWEEN 1 AND 12) THEN 'Invalid month'
         WHEN item_id IS NULL THEN 'Missing item ID'
         WHEN item_desc IS NULL THEN 'Missing or Empty description'
         WHEN NOT regexp_matches(item_desc,
           '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
           THEN 'Empty description after trimming'
         WHEN item_index IS NULL OR NOT (item_index > 0) THEN 'Invalid index value'
    END AS reason
  FROM staged
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, item_id ORDER BY source_file, row_num) AS occurrence
  FROM tagged WHERE reason IS NULL
),
kept AS (
  SELECT * FROM ranked WHERE occurrence = 1
),
clean AS (
  SELECT make_date(CAST(date // 100 AS INTEGER), CAST(date % 100 AS INTEGER), 1) AS date,
         item_id, item_desc, item_index, source_file, row_num
  FROM kept
),
duplicates AS (
  SELECT r.source_file, r.row_num, r.date, r.item_id, r.item_desc, r.item_index,
         k.source_file AS kept_file, k.row_num AS kept_row_num,
         (r.item_desc IS NOT DISTINCT FROM k.item_desc) AND
         ((r.item_index IS NOT DISTINCT FROM k.item_index) OR (isnan(r.item_index) AND isnan(k.item_index))) AS same_values
  FROM ranked r JOIN kept k ON r.date = k.date AND r.item_id = k.item_id
  WHERE r.occurrence > 1
),
quarantine AS (
  SELECT source_file, row_num, reason, date, item_id, item_desc, item_index FROM tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT source_file, row_num, 'Duplicate entries', date, item_id, item_desc, item_index FROM duplicates
),
batch_items AS (
  SELECT item_id, arg_max(item_desc, date) AS item_desc FROM clean GROUP BY item_id
),
batch_measurements AS (
  SELECT date, item_id, CAST(item_index AS FLOAT) AS item_index FROM clean
),
items_after AS (
  SELECT item_id, item_desc FROM stored_items s WHERE NOT EXISTS (SELECT 1 FROM batch_items b WHERE b.item_id = s.item_id)
  UNION ALL SELECT item_id, item_desc FROM batch_items
),
measurements_after AS (
  SELECT date, item_id, item_index FROM stored_index s
  WHERE NOT EXISTS (SELECT 1 FROM batch_measurements b WHERE b.date = s.date AND b.item_id = s.item_id)
  UNION ALL SELECT date, item_id, item_index FROM batch_measurements
),
measurement_pairs AS (
  SELECT s.date, s.item_id, s.item_index AS old_index, b.item_index AS new_index,
    CASE WHEN s.item_index IS NULL OR b.item_index IS NULL THEN false
         WHEN isnan(s.item_index) OR isnan(b.item_index) THEN isnan(s.item_index) <> isnan(b.item_index)
         WHEN s.item_index = b.item_index THEN false
         ELSE abs(CAST(s.item_index AS DOUBLE) - CAST(b.item_index AS DOUBLE)) > 0.001 END AS counted
  FROM stored_index s JOIN batch_measurements b ON s.date = b.date AND s.item_id = b.item_id
),
file_period_keys AS (
  SELECT file_name, clean,
    CASE WHEN q <> '' AND TRY_CAST(substr(q, 1, 4) AS INTEGER) BETWEEN 1900 AND 2100 THEN q
         WHEN m <> '' AND TRY_CAST(substr(m, 1, 4) AS INTEGER) BETWEEN 1900 AND 2100 THEN m
         WHEN y <> '' AND TRY_CAST(y AS INTEGER) BETWEEN 1900 AND 2100 THEN y
         ELSE clean END AS period_key
  FROM (
    SELECT file_name, clean, regexp_extract(clean, '([0-9]{4})q([1-4])', 0) AS q,
           regexp_extract(clean, '([0-9]{4})(0[1-9]|1[0-2])', 0) AS m,
           regexp_extract(clean, 'itemindices([0-9]{4})', 1) AS y
    FROM (SELECT DISTINCT file_name,
                 lower(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), '[^\p{L}\p{N}]', '', 'g')) AS clean
          FROM landed_files WHERE file_name IS NOT NULL AND file_name <> '')
  )
),
archives AS (
  SELECT l.path, l.file_name, k.period_key AS archive_key,
    CASE WHEN regexp_full_match(k.period_key, '[0-9]{4}') THEN 'yearly'
         WHEN contains(k.period_key, 'q') AND regexp_matches(k.period_key, '^[0-9]{4}') THEN 'quarterly'
         WHEN regexp_full_match(k.period_key, '[0-9]{6}') THEN 'monthly'
         ELSE 'unknown' END AS archive_class
  FROM landed_files l JOIN file_period_keys k ON l.file_name = k.file_name
  WHERE l.archive_path IS NULL AND ends_with(lower(l.file_name), '.zip')
),
archive_members AS (
  SELECT l.archive_path, l.member_pos, l.file_name AS member_name, CAST(NULL AS VARCHAR) AS error
  FROM landed_files l JOIN archives a ON l.archive_path = a.path
  WHERE l.file_name <> ''
  UNION ALL
  SELECT a.path, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'unreadable'
  FROM archives a WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.archive_path = a.path)
),
classified_members AS (
  SELECT m.archive_path, m.member_pos, m.member_name, k.period_key AS member_key,
    CASE WHEN contains(k.period_key, 'q') THEN 'quarterly'
         WHEN regexp_full_match(k.period_key, '[0-9]{6}') THEN 'monthly'
         ELSE 'other' END AS member_class
  FROM archive_members m JOIN file_period_keys k ON m.member_name = k.file_name
),
page_bodies AS (
  SELECT page_id, regexp_replace(regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
                                 '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g') AS body
  FROM release_pages
),
anchor_list AS (
  SELECT page_id, regexp_extract_all(body, '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>.*?</a\s*>') AS l
  FROM page_bodies
),
anchor_raw AS (
  SELECT page_id, unnest(l) AS a, unnest(generate_series(1, len(l))) AS anchor_pos FROM anchor_list
),
anchor_parts AS (
  SELECT page_id, CAST(anchor_pos AS INTEGER) AS anchor_pos,
    regexp_extract(a, '(?is)^<a((?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?)>', 1) AS attrs,
    regexp_replace(regexp_extract(a, '(?is)^<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>(.*)</a\s*>$', 1),
                   '(?s)<[^>]*>', '', 'g') AS text_raw
  FROM anchor_raw
),
anchor_named AS (
  SELECT page_id, anchor_pos,
    replace(replace(replace(replace(replace(
      CASE WHEN regexp_matches(attrs, '(?is)(^|\s)href\s*=')
           THEN regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
             || regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
             || regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END,
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)) AS href_n,
    replace(replace(replace(replace(replace(text_raw,
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)) AS text_n
  FROM anchor_parts
),
anchors AS (
  SELECT page_id, anchor_pos,
    regexp_replace(list_reduce(list_prepend(href_n, list_filter(list_distinct(
        regexp_extract_all(href_n, '&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});')),
        lambda r: NOT regexp_matches(r, '^&#(0*38|[xX]0*26);$'))),
      lambda acc, r: replace(acc, r, chr(CASE WHEN r[3] IN ('x', 'X')
        THEN CAST('0x' || substr(r, 4, length(r) - 4) AS INTEGER)
        ELSE CAST(substr(r, 3, length(r) - 3) AS INTEGER) END))),
      '&amp;|&#0*38;|&#[xX]0*26;', '&', 'g') AS href,
    regexp_replace(list_reduce(list_prepend(text_n, list_filter(list_distinct(
        regexp_extract_all(text_n, '&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});')),
        lambda r: NOT regexp_matches(r, '^&#(0*38|[xX]0*26);$'))),
      lambda acc, r: replace(acc, r, chr(CASE WHEN r[3] IN ('x', 'X')
        THEN CAST('0x' || substr(r, 4, length(r) - 4) AS INTEGER)
        ELSE CAST(substr(r, 3, length(r) - 3) AS INTEGER) END))),
      '&amp;|&#0*38;|&#[xX]0*26;', '&', 'g') AS text
  FROM anchor_named
),
links AS (
  SELECT page_id, anchor_pos, href FROM anchors
  WHERE href IS NOT NULL AND href <> ''
    AND (contains(href, 'upload-itemindices') OR contains(href, '/itemindices'))
    AND (ends_with(href, '.csv') OR ends_with(href, '.xlsx') OR ends_with(href, '.zip'))
),
link_names AS (
  SELECT page_id, anchor_pos, href, 'https://stats.example.org' || href AS url,
         string_split(href, '/')[-1] AS file_name
  FROM links
),
link_keys AS (
  SELECT page_id, anchor_pos, href, file_name,
    CASE WHEN q <> '' AND TRY_CAST(substr(q, 1, 4) AS INTEGER) BETWEEN 1900 AND 2100 THEN q
         WHEN m <> '' AND TRY_CAST(substr(m, 1, 4) AS INTEGER) BETWEEN 1900 AND 2100 THEN m
         WHEN y <> '' AND TRY_CAST(y AS INTEGER) BETWEEN 1900 AND 2100 THEN y
         ELSE clean END AS period_key
  FROM (
    SELECT *, regexp_extract(clean, '([0-9]{4})q([1-4])', 0) AS q,
           regexp_extract(clean, '([0-9]{4})(0[1-9]|1[0-2])', 0) AS m,
           regexp_extract(clean, 'itemindices([0-9]{4})', 1) AS y
    FROM (SELECT *, lower(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), '[^\p{L}\p{N}]', '', 'g')) AS clean
          FROM link_names)
  )
),
first_links AS (
  SELECT page_id, anchor_pos, href, file_name, period_key FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, period_key ORDER BY anchor_pos) AS k FROM link_keys
  ) WHERE k = 1
),
latest_pages AS (
  SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM release_pages GROUP BY url
),
landing AS (
  SELECT page_id, url FROM latest_pages WHERE ends_with(url, '/current')
),
editions AS (
  SELECT a.page_id, a.anchor_pos, a.href, 'https://stats.example.org' || a.href AS url
  FROM anchors a JOIN landing l ON a.page_id = l.page_id
  WHERE a.href IS NOT NULL AND contains(lower(a.text), 'previous versions')
    AND (contains(a.href, 'upload-itemindices') OR contains(a.href, '/itemindices'))
),
followed AS (
  SELECT e.page_id AS landing_page_id, e.anchor_pos, e.url, p.page_id AS edition_page_id
  FROM editions e LEFT JOIN latest_pages p ON e.url = p.url
),
run_links AS (
  SELECT landing_page_id, CAST(row_number() OVER (PARTITION BY landing_page_id
           ORDER BY origin_rank, edition_pos, anchor_pos) AS INTEGER) AS link_seq,
         origin, page_id, anchor_pos, href, file_name, period_key
  FROM (
    SELECT l.page_id AS landing_page_id, 'main' AS origin, 0 AS origin_rank, 0 AS edition_pos,
           f.page_id, f.anchor_pos, f.href, f.file_name, f.period_key
    FROM landing l JOIN first_links f ON f.page_id = l.page_id
    UNION ALL
    SELECT fo.landing_page_id, 'previous', 1, fo.anchor_pos,
           f.page_id, f.anchor_pos, f.href, f.file_name, f.period_key
    FROM followed fo JOIN first_links f ON f.page_id = fo.edition_page_id
  )
)
