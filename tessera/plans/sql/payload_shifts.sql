-- The day that splits the payload sizes of a URL best, by comparing all pairs of requests.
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
r AS (SELECT base_url, bytes, (request_ts AT TIME ZONE 'UTC')::DATE AS day FROM v
      WHERE base_url IS NOT NULL AND bytes IS NOT NULL AND request_ts IS NOT NULL),
c AS (SELECT base_url, day, bytes, count(*) AS c FROM r GROUP BY ALL),
pairs AS (SELECT a.base_url, b.day AS earlier, a.day AS later, sum(a.c * b.c * sign(a.bytes - b.bytes)) AS s
          FROM c a JOIN c b ON a.base_url = b.base_url AND b.day < a.day GROUP BY ALL),
days AS (SELECT base_url, day, count(*) AS c FROM r GROUP BY ALL),
splits AS (SELECT d.base_url, d.day, (SELECT sum(c) FROM days e WHERE e.base_url = d.base_url AND e.day < d.day)::BIGINT AS before,
                  (SELECT sum(c) FROM days e WHERE e.base_url = d.base_url AND e.day >= d.day)::BIGINT AS after,
                  (SELECT sum(s) FROM pairs p WHERE p.base_url = d.base_url AND earlier < d.day AND later >= d.day)::BIGINT AS u
           FROM days d)
SELECT base_url, day AS shift_day, before AS requests_before, after AS requests_after, u,
       least(1, 2 * exp(-6 * u::DOUBLE * u / ((before + after)::DOUBLE ** 3 + (before + after)::DOUBLE ** 2))) AS p_value
FROM splits WHERE before > 0
QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY abs(u) DESC, day) = 1
