SELECT page_id, anchor_pos, href, url FROM editions
