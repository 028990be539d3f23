SELECT page_id, anchor_pos, href FROM links
