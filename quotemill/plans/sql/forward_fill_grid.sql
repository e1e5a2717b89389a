-- Hourly grid per asset with the latest price at or before each hour.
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
span AS (SELECT coin_id, min(source_timestamp) AS first, max(source_timestamp) AS last FROM pts GROUP BY coin_id),
grid AS (
  SELECT coin_id, unnest(generate_series(
           CASE WHEN date_trunc('hour', first) = first THEN first ELSE date_trunc('hour', first) + INTERVAL 1 HOUR END,
           date_trunc('hour', last), INTERVAL 1 HOUR)) AS grid_ts
  FROM span)
SELECT g.coin_id, g.grid_ts, p.price, p.source_timestamp AS as_of,
       epoch(g.grid_ts) - epoch(p.source_timestamp) AS age_seconds
FROM grid g ASOF JOIN pts p ON g.coin_id = p.coin_id AND g.grid_ts >= p.source_timestamp
