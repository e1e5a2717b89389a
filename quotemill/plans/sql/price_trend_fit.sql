-- Least-squares trend of log daily closes per asset.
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
xy AS (SELECT coin_id, CAST(day - min(day) OVER (PARTITION BY coin_id) AS DOUBLE) AS x, ln(close) AS y FROM closes),
f AS (SELECT coin_id, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
             var_pop(y) AS vy, regr_r2(y, x) AS r2 FROM xy GROUP BY coin_id HAVING count(*) >= 10)
SELECT coin_id, CAST(n AS INTEGER) AS days, b AS slope_per_day, a AS intercept,
       CASE WHEN vy > 0 THEN r2 END AS r2, exp(b) - 1 AS growth_per_day FROM f
