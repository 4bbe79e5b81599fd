SELECT corpus, count(*) AS vocabulary_size, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM (SELECT corpus, cnt, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC)) AS x FROM @corpus_counts())
GROUP BY corpus HAVING count(DISTINCT cnt) > 1
