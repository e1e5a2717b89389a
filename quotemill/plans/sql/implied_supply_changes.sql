-- Daily implied supply (cap / price) moves above one percent.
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
s AS (
  SELECT coin_id, day, arg_max(sup, source_timestamp) AS supply FROM (
    SELECT coin_id, day, source_timestamp, avg(market_cap_usd / price_usd) AS sup FROM q
    WHERE market_cap_usd > 0 AND NOT isnan(market_cap_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2),
p AS (SELECT *, lag(day) OVER w AS prev_day, lag(supply) OVER w AS prev_supply FROM s
      WINDOW w AS (PARTITION BY coin_id ORDER BY day))
SELECT coin_id, day, supply, prev_day, prev_supply, supply / prev_supply - 1 AS change_ratio
FROM p WHERE prev_day IS NOT NULL AND abs(supply / prev_supply - 1) > 0.01
