-- Files, lines, blank lines, tokens and distinct tokens per source.
WITH f AS (
  SELECT regexp_replace(path, '^.*/', '') AS source,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS ls
  FROM corpus_files),
base AS (SELECT source, count(*) AS files, sum(len(ls)) AS lines FROM f GROUP BY source),
l AS (SELECT source, unnest(ls) AS line FROM f),
w AS (SELECT source, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l),
t AS (SELECT source, sum(CASE WHEN len(w) = 0 THEN 1 ELSE 0 END) AS blank_lines, sum(len(w)) AS tokens FROM w GROUP BY source),
k AS (SELECT source, unnest(w) AS tok FROM w),
d AS (SELECT source, count(DISTINCT tok) AS distinct_tokens FROM k GROUP BY source)
SELECT base.source, files::BIGINT AS files, lines::BIGINT AS lines,
       coalesce(blank_lines, 0)::BIGINT AS blank_lines, coalesce(tokens, 0)::BIGINT AS tokens,
       coalesce(distinct_tokens, 0)::BIGINT AS distinct_tokens
FROM base LEFT JOIN t USING (source) LEFT JOIN d USING (source)
