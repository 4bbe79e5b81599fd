SELECT line_id, start_pos, word FROM @all_tokens(corpus_lines) WHERE list_contains(kinds, 'lexicon')
