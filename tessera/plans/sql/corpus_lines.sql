-- Every line of every file with its 1-based number.
WITH f AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS source,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM corpus_files WHERE content <> ''),
l AS (SELECT path, source, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS line_no FROM f),
w AS (SELECT path, source, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS w FROM l)
SELECT path, source, line_no::BIGINT AS line_no, line FROM l
