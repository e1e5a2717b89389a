-- Daily per-asset mart.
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
caps AS (
  SELECT coin_id, day, arg_max(cap, source_timestamp) AS day_cap FROM (
    SELECT coin_id, day, source_timestamp, avg(market_cap_usd) AS cap FROM q
    WHERE market_cap_usd > 0 AND NOT isnan(market_cap_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2
),
ranked AS (SELECT coin_id, day, day_cap, CAST(row_number() OVER (PARTITION BY day ORDER BY day_cap DESC, coin_id) AS INTEGER) AS cap_rank FROM caps),
v AS (
  SELECT coin_id, day, arg_max(vol, source_timestamp) AS day_volume FROM (
    SELECT coin_id, day, source_timestamp, avg(volume_24h_usd) AS vol FROM q
    WHERE volume_24h_usd IS NOT NULL AND NOT isnan(volume_24h_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2),
n AS (SELECT coin_id, day, count(*) AS quotes FROM q GROUP BY 1, 2)
SELECT r.coin_id, r.day, r.close, r.close / r.prev_close - 1 AS simple_return, k.day_cap, v.day_volume,
       n.quotes, k.cap_rank
FROM rets r JOIN n USING (coin_id, day) LEFT JOIN ranked k USING (coin_id, day) LEFT JOIN v USING (coin_id, day)
