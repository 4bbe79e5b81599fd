SELECT coalesce(sum(cnt), 0)::BIGINT AS token_total, count(*) AS vocabulary_size FROM @counts(corpus_lines)
