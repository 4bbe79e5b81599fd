SELECT dict_name, word, last_edit_id FROM @edited_lists()
