-- Daily top five gainers and losers by close-to-close return.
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
sr AS (SELECT coin_id, day, close / prev_close - 1 AS ret FROM rets WHERE prev_day IS NOT NULL),
ranked AS (
  SELECT day, 'up' AS direction, CAST(row_number() OVER (PARTITION BY day ORDER BY ret DESC, coin_id) AS INTEGER) AS rank, coin_id, ret FROM sr
  UNION ALL
  SELECT day, 'down', CAST(row_number() OVER (PARTITION BY day ORDER BY ret ASC, coin_id) AS INTEGER), coin_id, ret FROM sr)
SELECT day, direction, rank, coin_id, ret AS simple_return FROM ranked WHERE rank <= 5
