-- Every line and file with the list of names that select it.
SELECT false AS is_file, list_distinct([corpus, 'full']) AS docs, text FROM corpus_lines
UNION ALL
SELECT true, list_distinct([file_path, regexp_replace(file_path, '/[^/]*$', '')]), text FROM @file_texts(text_files)
