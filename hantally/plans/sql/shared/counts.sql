-- The frequency table of a table's text.
SELECT word, count(*) AS cnt FROM @tokens($1) GROUP BY word
