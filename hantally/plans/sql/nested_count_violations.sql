WITH words AS MATERIALIZED (SELECT * FROM @run_counts() WHERE regexp_full_match(word, '[一-鿿]{2,}'))
SELECT run_id, part.word AS inner_word, whole.word AS outer_word, part.cnt AS inner_cnt, whole.cnt AS outer_cnt
FROM words part JOIN words whole USING (run_id)
WHERE contains(whole.word, part.word) AND part.cnt < whole.cnt
    AND NOT regexp_full_match(part.word, '[零一二两三四五六七八九十百千万亿]+')
