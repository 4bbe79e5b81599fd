SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS rank_no, word, cnt,
    cnt / sum(cnt) OVER (PARTITION BY corpus) AS token_share
FROM @corpus_counts() QUALIFY rank_no <= 50
