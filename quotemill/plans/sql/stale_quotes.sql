-- Runs of three or more consecutive quotes with the same price.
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
o AS (
  SELECT coin_id, source_timestamp, price_usd,
         lag(price_usd) OVER (PARTITION BY coin_id ORDER BY source_timestamp, price_usd, market_cap_usd, volume_24h_usd, coin_symbol) AS pp,
         row_number() OVER (PARTITION BY coin_id ORDER BY source_timestamp, price_usd, market_cap_usd, volume_24h_usd, coin_symbol) AS rn
  FROM q),
g AS (SELECT *, sum(CASE WHEN pp IS NULL OR pp <> price_usd THEN 1 ELSE 0 END) OVER (PARTITION BY coin_id ORDER BY rn) AS run FROM o)
SELECT coin_id, min(source_timestamp) AS run_start, max(source_timestamp) AS run_end, count(*) AS quotes,
       any_value(price_usd) AS price_usd
FROM g GROUP BY coin_id, run HAVING count(*) >= 3
