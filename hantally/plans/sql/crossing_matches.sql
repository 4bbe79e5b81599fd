WITH hits AS MATERIALIZED (SELECT row_id, start_pos, word FROM @all_tokens(corpus_lines) WHERE list_contains(kinds, 'lexicon')),
tails AS (SELECT *, unnest(range(1, length(word)))::INTEGER AS overlap_chars FROM hits)
SELECT a.word AS left_word, b.word AS right_word, overlap_chars, count(*) AS cnt
FROM tails a JOIN hits b ON a.row_id = b.row_id AND b.start_pos = a.start_pos + length(a.word) - overlap_chars
WHERE length(b.word) > overlap_chars GROUP BY ALL
