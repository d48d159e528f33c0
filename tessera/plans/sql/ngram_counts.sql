-- Occurrences per distinct bigram.
WITH f AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS source,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM corpus_files WHERE content <> ''),
l AS (SELECT path, source, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS line_no FROM f),
w AS (SELECT path, source, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
g AS (SELECT path, source, line_no, w, unnest(range(1, len(w))) AS pos FROM w),
o AS (SELECT path, source, line_no, pos, w[pos] || ' ' || w[pos + 1] AS ngram FROM g)
SELECT ngram, count(*)::BIGINT AS occurrences FROM o GROUP BY ngram
