SELECT line_id, start_pos, word FROM @tokens(corpus_lines)
