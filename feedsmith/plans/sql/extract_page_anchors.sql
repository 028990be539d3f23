SELECT page_id, anchor_pos, href, text FROM anchors
