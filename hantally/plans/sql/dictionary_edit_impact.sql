WITH edited AS MATERIALIZED @edited_lists(),
old AS @counts(corpus_lines),
new AS (
    WITH lexicon AS (SELECT word FROM edited WHERE dict_name = 'lexicon'),
    unit_words AS (SELECT word FROM edited WHERE dict_name = 'unit_words'),
    stop_words AS (SELECT word FROM edited WHERE dict_name = 'stop_words')
    SELECT * FROM @counts(corpus_lines)
)
SELECT word, coalesce(old.cnt, 0) AS cnt_before, coalesce(new.cnt, 0) AS cnt_after
FROM old FULL JOIN new USING (word) WHERE cnt_before != cnt_after
