-- The registered project whose name shares most with each description that lacks a code.
WITH wanted AS (
    SELECT DISTINCT actividad FROM (${watchlist_entries})
    WHERE code IS NULL AND trim(actividad) <> ''
),
descriptions AS (SELECT actividad, ${word_set(actividad)} AS words FROM wanted),
names AS (
    SELECT DISTINCT ${registry_cui} AS cui, ${word_set(nombre_inversion)} AS words
    FROM registry_detail
    WHERE cui IS NOT NULL
),
best AS (
    SELECT actividad, cui, count(*) / (len(d.words) + len(n.words) - count(*)) AS similarity
    FROM (SELECT *, unnest(words) AS word FROM descriptions) AS d
    JOIN (SELECT *, unnest(words) AS word FROM names) AS n USING (word)
    GROUP BY actividad, cui, d.words, n.words
    HAVING similarity >= 0.65
    QUALIFY row_number() OVER (PARTITION BY actividad ORDER BY similarity DESC, cui) = 1
)
FROM wanted LEFT JOIN best USING (actividad)
