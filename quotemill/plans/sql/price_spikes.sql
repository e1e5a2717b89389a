-- Log returns more than six standard deviations from the previous 48 returns.
WITH q AS (
  SELECT DISTINCT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp,
         CAST(source_timestamp AS DATE) AS day
  FROM market_facts
  WHERE coin_id <> '' AND source_timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)
),
pts AS (
  SELECT coin_id, source_timestamp, avg(price_usd) AS price
  FROM q GROUP BY coin_id, source_timestamp
),
prev AS (
  SELECT coin_id, source_timestamp, price,
         lag(source_timestamp) OVER (PARTITION BY coin_id ORDER BY source_timestamp) AS prev_timestamp,
         lag(price) OVER (PARTITION BY coin_id ORDER BY source_timestamp) AS prev_price
  FROM pts
),
r AS (SELECT coin_id, source_timestamp, ln(price / prev_price) AS log_return FROM prev WHERE prev_timestamp IS NOT NULL),
s AS (
  SELECT coin_id, source_timestamp, log_return,
         count(log_return) OVER w AS n, avg(log_return) OVER w AS window_mean, stddev_samp(log_return) OVER w AS window_std
  FROM r WINDOW w AS (PARTITION BY coin_id ORDER BY source_timestamp ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING))
SELECT coin_id, source_timestamp, log_return, window_mean, window_std, (log_return - window_mean) / window_std AS z
FROM s WHERE n = 48 AND window_std > 0 AND abs((log_return - window_mean) / window_std) > 6
