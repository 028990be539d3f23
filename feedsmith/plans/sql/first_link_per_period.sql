SELECT page_id, anchor_pos, href, file_name, period_key FROM first_links
