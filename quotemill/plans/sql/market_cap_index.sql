-- Hourly total market cap and an index based at 1000 in the first hour.
WITH q AS (
  SELECT DISTINCT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp,
         CAST(source_timestamp AS DATE) AS day
  FROM market_facts
  WHERE coin_id <> '' AND source_timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)
),
pts AS (
  SELECT coin_id, day, source_timestamp, avg(price_usd) AS price
  FROM q GROUP BY coin_id, day, source_timestamp
),
closes AS (
  SELECT coin_id, day, arg_max(price, source_timestamp) AS close FROM pts GROUP BY coin_id, day
),
rets AS (
  SELECT coin_id, day, close,
         lag(day) OVER (PARTITION BY coin_id ORDER BY day) AS prev_day,
         lag(close) OVER (PARTITION BY coin_id ORDER BY day) AS prev_close
  FROM closes
),
hc AS (
  SELECT coin_id, hour, arg_max(cap, source_timestamp) AS cap FROM (
    SELECT coin_id, date_trunc('hour', source_timestamp) AS hour, source_timestamp, avg(market_cap_usd) AS cap
    FROM q WHERE market_cap_usd > 0 AND NOT isnan(market_cap_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2),
h AS (SELECT hour, count(*) AS assets, sum(cap) AS total_cap FROM hc GROUP BY hour)
SELECT hour, assets, total_cap, 1000 * total_cap / (SELECT arg_min(total_cap, hour) FROM h) AS index_level FROM h
