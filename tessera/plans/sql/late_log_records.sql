-- Records collected two or more hours after their request hour.
WITH d AS (SELECT DISTINCT log_id, source_file, line, request_ts FROM access_log),
a AS (SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/access-([0-9]{2})\.log$', 1) AS day_s,
              regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/access-([0-9]{2})\.log$', 2) AS hh FROM d),
h AS (SELECT *, CASE WHEN day_s <> '' THEN epoch_us(strptime(day_s, '%Y-%m-%d')) + hh::BIGINT * 3600000000 END AS arr_us,
             (epoch_us(request_ts) // 3600000000) * 3600000000 AS req_us FROM a),
k AS (SELECT *, ((arr_us - req_us) // 3600000000)::INTEGER AS lateness_hours FROM h)
SELECT log_id, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN NULL ELSE string_split(regexp_replace(line, ',+$', ''), ',')[1] END AS base_url,
       request_ts, make_timestamp(arr_us) AS arrival_hour, lateness_hours
FROM k WHERE request_ts IS NOT NULL AND lateness_hours >= 2
