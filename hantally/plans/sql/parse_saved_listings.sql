SELECT run_id, line_no, word, cnt FROM @listed()
