-- The sums of the well-formed partial counts.
SELECT word, sum(cnt)::BIGINT AS cnt FROM partial_counts WHERE word != '' AND partial_counts.cnt >= 0 GROUP BY word
