SELECT line_id, @normalized(text) AS text FROM corpus_lines WHERE regexp_matches(corpus_lines.text, '[^\x00-\x20]')
