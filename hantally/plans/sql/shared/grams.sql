-- Every string of up to $1 Han characters, with its neighbours; the edge of a run is ''.
WITH runs AS (SELECT unnest(regexp_extract_all(text, '[一-鿿]+')) AS run FROM corpus_lines),
places AS (SELECT run, unnest(range(1, length(run) + 1)) AS place FROM runs),
nearby AS (SELECT if(place = 1, '', run[place - 1]) AS previous, substring(run, place, $1 + 1) AS ahead FROM places)
SELECT left(ahead, size) AS gram, previous, ahead[size + 1] AS next
FROM nearby, range(1, $1 + 1) AS sizes(size) WHERE length(ahead) >= size
