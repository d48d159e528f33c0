-- Bigrams with a log-likelihood ratio that chance rarely gives.
WITH f AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS source,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM corpus_files WHERE content <> ''),
l AS (SELECT path, source, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS line_no FROM f),
w AS (SELECT path, source, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
g AS (SELECT path, source, line_no, w, unnest(range(1, len(w))) AS pos FROM w),
o AS (SELECT path, source, line_no, pos, w[pos] || ' ' || w[pos + 1] AS ngram FROM g),
k AS (SELECT ngram, split_part(ngram, ' ', 1) AS x, split_part(ngram, ' ', 2) AS y, count(*)::HUGEINT AS o FROM o GROUP BY ngram),
t AS (SELECT *, sum(o) OVER (PARTITION BY x) AS r, sum(o) OVER (PARTITION BY y) AS c, sum(o) OVER () AS n FROM k),
e AS (SELECT *, [o, r - o, c - o, n - r - c + o] AS seen, [r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n] AS e FROM t),
s AS (SELECT *, 2 * list_sum([CASE WHEN seen[i] = 0 THEN 0 ELSE seen[i] * ln(seen[i] / e[i]) END FOR i IN range(1, 5)]) AS score FROM e)
SELECT ngram, o::BIGINT AS occurrences, r * c / n AS expected, score FROM s WHERE o >= 5 AND o * n > r * c AND score >= 10.83
