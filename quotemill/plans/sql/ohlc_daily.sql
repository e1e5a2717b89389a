-- Daily candles: open/close are the mean price at the first/last source time of the UTC day.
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
dq AS (SELECT coin_id, day, max(price_usd) AS high, min(price_usd) AS low, count(*) AS quotes FROM q GROUP BY 1, 2)
SELECT p.coin_id, p.day, arg_min(price, source_timestamp) AS open, any_value(high) AS high, any_value(low) AS low,
       arg_max(price, source_timestamp) AS close, any_value(quotes) AS quotes
FROM pts p JOIN dq USING (coin_id, day) GROUP BY p.coin_id, p.day
