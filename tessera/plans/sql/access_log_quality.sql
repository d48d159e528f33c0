-- Copies, empty, malformed, untimed and late records per log file.
WITH r AS (SELECT source_file, log_id, count(*) AS copies FROM access_log GROUP BY 1, 2),
d AS (SELECT DISTINCT log_id, source_file, line, request_ts FROM access_log),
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
a AS (SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/access-([0-9]{2})\.log$', 1) AS day_s,
              regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/access-([0-9]{2})\.log$', 2) AS hh FROM d),
h AS (SELECT *, CASE WHEN day_s <> '' THEN epoch_us(strptime(day_s, '%Y-%m-%d')) + hh::BIGINT * 3600000000 END AS arr_us,
             (epoch_us(request_ts) // 3600000000) * 3600000000 AS req_us FROM a),
k AS (SELECT *, ((arr_us - req_us) // 3600000000)::INTEGER AS lateness_hours FROM h),
bad AS (SELECT log_id, source_file FROM v WHERE base_url IS NULL OR bytes IS NULL)
SELECT r.source_file, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS records,
       (sum(copies) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE k.line = '')::BIGINT AS empty_lines,
       count(bad.log_id)::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE k.request_ts IS NULL)::BIGINT AS null_request_ts,
       count(*) FILTER (WHERE k.lateness_hours >= 2)::BIGINT AS late_records
FROM r JOIN k USING (source_file, log_id) LEFT JOIN bad USING (source_file, log_id)
GROUP BY r.source_file
