-- Requests more than three standard deviations from the mean of their URL.
-- floor(sum(y) / n) is taken as sum(y // n) + sum(y % n) // n so no sum exceeds 128 bits.
WITH d AS (SELECT DISTINCT log_id, source_file, line, request_ts FROM access_log),
p AS (SELECT *, regexp_replace(line, ',+$', '') AS s FROM d WHERE line <> ''),
f AS (SELECT *, CASE WHEN s = '' THEN NULL ELSE string_split(s, ',') END AS fl FROM p),
z AS (SELECT *, fl[1] AS base_url, fl[-1] AS size_text,
             regexp_full_match(coalesce(fl[-1], ''), '[0-9]+[A-Z]+') AS ok FROM f),
u AS (SELECT *, CASE WHEN ok THEN regexp_extract(size_text, '([A-Z]+)$', 1) END AS unit,
             CASE WHEN ok THEN ltrim(regexp_extract(size_text, '^([0-9]+)', 1), '0') END AS digits FROM z),
b AS (SELECT *, CASE WHEN NOT ok THEN NULL
                     WHEN unit NOT IN ('B', 'KB', 'MB', 'GB', 'TB', 'PB') THEN 0::HUGEINT
                     WHEN length(digits) > 20 THEN NULL
                     ELSE (CASE WHEN digits = '' THEN 0::HUGEINT ELSE TRY_CAST(digits AS HUGEINT) END)
                          * (CASE unit WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576
                                       WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776
                                       ELSE 1125899906842624 END)::HUGEINT END AS hb FROM u),
v AS (SELECT *, CASE WHEN hb < 9223372036854775808::HUGEINT THEN hb::BIGINT END AS bytes FROM b),
ok_rows AS (SELECT log_id, source_file, request_ts, base_url, bytes FROM v WHERE base_url IS NOT NULL AND bytes IS NOT NULL),
g AS (SELECT base_url, count(*)::HUGEINT AS n, sum(bytes::HUGEINT) AS s, min(bytes) AS min_bytes, max(bytes) AS max_bytes
      FROM ok_rows GROUP BY base_url),
m AS (SELECT *, s // n AS mean FROM g),
y AS (SELECT o.base_url, m.n, ((o.bytes::HUGEINT - m.mean) * (o.bytes::HUGEINT - m.mean)) AS y
      FROM ok_rows o JOIN m USING (base_url)),
vv AS (SELECT base_url, sum(y // n) + sum(y % n) // any_value(n) AS variance FROM y GROUP BY base_url)
SELECT log_id, base_url, request_ts, bytes, mean::BIGINT AS mean_bytes, variance::DECIMAL(38,0) AS variance
FROM ok_rows JOIN m USING (base_url) JOIN vv USING (base_url)
WHERE ((bytes::HUGEINT - mean) * (bytes::HUGEINT - mean) + 8) // 9 > variance
