-- Tables that fill a table through one load or more, with the length of the shortest chain.
WITH RECURSIVE t AS (SELECT DISTINCT cluster, rtrim(db_name) AS database,
        lower(regexp_replace(regexp_replace(query, '(?s)/\*.*?\*/', ' ', 'g'), '''(?:[^'']|'''')*''', ' ', 'g')) AS text FROM recents),
-- Each word is followed by a blank, and other marks stand alone.
w AS (SELECT cluster, database, string_split_regex(trim(regexp_replace(text, '([,;()])', ' \1 ', 'g'), E' \t\n\r'), '\s+') AS words FROM t),
e AS (SELECT DISTINCT cluster, database, words[3] AS table_name, words[i + 1] AS source_name
      FROM (SELECT *, unnest(range(1, len(words))) AS i FROM w WHERE words[1] = 'insert' AND words[2] = 'into' AND contains(words[3], '.'))
      WHERE words[i] IN ('from', 'join') AND contains(words[i + 1], '.')),
c AS (SELECT *, 1::BIGINT AS steps FROM e
      UNION SELECT c.cluster, c.database, c.table_name, e.source_name, steps + 1 FROM c JOIN e
        ON e.cluster = c.cluster AND e.database = c.database AND e.table_name = c.source_name WHERE steps < 12)
SELECT cluster, database, table_name, source_name, min(steps) AS steps FROM c WHERE table_name <> source_name GROUP BY ALL
