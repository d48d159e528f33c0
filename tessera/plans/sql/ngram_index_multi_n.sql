-- Unigrams, bigrams and trigrams occurring at least ten times.
WITH f AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS source,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM corpus_files WHERE content <> ''),
l AS (SELECT path, source, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS line_no FROM f),
w AS (SELECT path, source, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
g1 AS (SELECT source, unnest(w) AS ngram FROM w),
p2 AS (SELECT source, w, unnest(range(1, len(w))) AS pos FROM w),
p3 AS (SELECT source, w, unnest(range(1, len(w) - 1)) AS pos FROM w),
o AS (SELECT 1 AS n, source, ngram FROM g1
      UNION ALL SELECT 2, source, w[pos] || ' ' || w[pos + 1] FROM p2
      UNION ALL SELECT 3, source, w[pos] || ' ' || w[pos + 1] || ' ' || w[pos + 2] FROM p3)
SELECT n::INTEGER AS n, ngram, count(*)::BIGINT AS occurrences, list_sort(list_distinct(list(source))) AS sources
FROM o GROUP BY n, ngram HAVING count(*) >= 10
