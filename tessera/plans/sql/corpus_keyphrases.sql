-- Ten bigrams per file with the highest tf x ln(files / files with it).
WITH f AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS source,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM corpus_files WHERE content <> ''),
l AS (SELECT path, source, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS line_no FROM f),
w AS (SELECT path, source, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
g AS (SELECT path, source, line_no, w, unnest(range(1, len(w))) AS pos FROM w),
o AS (SELECT path, source, line_no, pos, w[pos] || ' ' || w[pos + 1] AS ngram FROM g),
k AS (SELECT path, ngram, count(*)::BIGINT AS occurrences FROM o GROUP BY path, ngram),
t AS (SELECT *, count(*) OVER (PARTITION BY ngram) AS files, (SELECT count(DISTINCT path) FROM k) AS total FROM k),
s AS (SELECT *, occurrences * ln(total / files) AS score FROM t WHERE files < total),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY printf('%.8e', score)::DOUBLE DESC, ngram)::INT AS rank FROM s)
SELECT path, rank, ngram, occurrences, files, score FROM r WHERE rank <= 10
