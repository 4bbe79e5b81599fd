-- The distinct normalized entries of a word list.
SELECT DISTINCT @normalized(word) AS word FROM $1 WHERE $1.word != ''
