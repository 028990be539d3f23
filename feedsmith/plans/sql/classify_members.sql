SELECT archive_path, member_pos, member_name, member_key, member_class FROM classified_members
