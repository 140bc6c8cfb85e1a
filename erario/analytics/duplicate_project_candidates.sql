-- Pairs of projects whose names share at least four fifths of their words.
WITH names AS (
    SELECT ${registry_cui} AS cui, min(nombre_inversion) AS name
    FROM registry_detail
    WHERE cui IS NOT NULL
    GROUP BY ALL
),
words AS (SELECT cui, len(${word_set(name)}) AS size, unnest(${word_set(name)}) AS word FROM names)
SELECT a.cui AS cui_a, b.cui AS cui_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words AS a JOIN words AS b ON a.word = b.word AND a.cui < b.cui
GROUP BY a.cui, b.cui, a.size, b.size
HAVING similarity >= 0.8
