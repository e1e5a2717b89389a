-- Day-over-day change of the reported 24-hour volume at the daily close.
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
v AS (
  SELECT coin_id, day, arg_max(vol, source_timestamp) AS volume FROM (
    SELECT coin_id, day, source_timestamp, avg(volume_24h_usd) AS vol FROM q
    WHERE volume_24h_usd IS NOT NULL AND NOT isnan(volume_24h_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2),
p AS (SELECT *, lag(volume) OVER (PARTITION BY coin_id ORDER BY day) AS prev_volume FROM v)
SELECT coin_id, day, volume, prev_volume,
       CASE WHEN prev_volume <> 0 THEN volume / prev_volume - 1 END AS change_ratio FROM p
