SELECT landing_page_id, anchor_pos, url, edition_page_id FROM followed
