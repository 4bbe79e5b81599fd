SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY if(is_asc, cnt, -cnt), word) AS rank_no, word, cnt
FROM @requests() JOIN @request_counts() USING (is_file, doc)
WHERE word_length IN (0, length(word))
QUALIFY count_limit = 0 OR rank_no <= count_limit
