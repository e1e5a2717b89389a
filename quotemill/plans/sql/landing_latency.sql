-- Landing delay per collector, lane and day with nearest-rank percentiles.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log WHERE landed_at IS NOT NULL),
l AS (
  SELECT collector, lane, CAST(timezone('UTC', poll_ts) AS DATE) AS day,
         (epoch_us(landed_at) - epoch_us(poll_ts)) / 1e6 AS latency FROM p),
r AS (
  SELECT *, row_number() OVER (PARTITION BY collector, lane, day ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY collector, lane, day) AS n FROM l)
SELECT collector, lane, day, count(*) AS landed, count(*) FILTER (WHERE latency > 300) AS late,
       min(latency) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_seconds,
       min(latency) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_seconds,
       max(latency) AS max_seconds
FROM r GROUP BY collector, lane, day
