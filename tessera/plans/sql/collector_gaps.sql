-- Runs of hours between an edge's first and last delivered hour that it did not deliver.
WITH h AS (
  SELECT DISTINCT source_file[1:7] AS edge,
         try_strptime(source_file[9:18] || ' ' || source_file[27:28], '%Y-%m-%d %H') AS hour
  FROM access_log
  WHERE regexp_full_match(source_file, 'edge-[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}/access-[0-9]{2}\.log')),
r AS (SELECT edge, min(hour) AS first, max(hour) AS last FROM h GROUP BY edge),
m AS (SELECT edge, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM r),
x AS (SELECT edge, hour FROM m ANTI JOIN h USING (edge, hour)),
g AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY edge ORDER BY hour) AS run FROM x)
SELECT edge, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*)::BIGINT AS missing_hours
FROM g GROUP BY edge, run
