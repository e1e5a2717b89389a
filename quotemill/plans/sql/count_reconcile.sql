-- Polls the log says landed against raw objects listed, per collector and day.
WITH logged AS (
  SELECT collector, CAST(timezone('UTC', poll_ts) AS DATE) AS day, count(*) AS logged
  FROM (SELECT DISTINCT ON (poll_id) * FROM poll_log WHERE landed_at IS NOT NULL) GROUP BY 1, 2),
listed AS (
  SELECT regexp_extract(key, '^([^/]+)/(raw/)?market_data_(\d{4}-\d{2}-\d{2})-\d{2}-\d{2}-\d{2}\.json$', 1) AS collector,
         CAST(regexp_extract(key, '^([^/]+)/(raw/)?market_data_(\d{4}-\d{2}-\d{2})-\d{2}-\d{2}-\d{2}\.json$', 3) AS DATE) AS day,
         count(*) AS listed
  FROM object_listing
  WHERE regexp_matches(key, '^([^/]+)/(raw/)?market_data_(\d{4}-\d{2}-\d{2})-\d{2}-\d{2}-\d{2}\.json$') AND size > 0
  GROUP BY 1, 2)
SELECT coalesce(a.collector, b.collector) AS collector, coalesce(a.day, b.day) AS day,
       coalesce(a.logged, 0) AS logged, coalesce(b.listed, 0) AS listed,
       coalesce(a.logged, 0) - coalesce(b.listed, 0) AS difference
FROM logged a FULL JOIN listed b ON a.collector = b.collector AND a.day = b.day
