-- The frequency table of every input that can be requested.
WITH inputs AS @request_inputs()
SELECT is_file, doc, word, count(*) AS cnt FROM (SELECT is_file, unnest(docs) AS doc, word FROM @tokens(inputs)) GROUP BY ALL
