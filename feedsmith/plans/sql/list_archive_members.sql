SELECT archive_path, member_pos, member_name, error FROM archive_members
