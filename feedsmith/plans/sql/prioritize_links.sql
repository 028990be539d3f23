SELECT landing_page_id, link_seq, origin, page_id, anchor_pos, href, file_name, period_key FROM run_links
