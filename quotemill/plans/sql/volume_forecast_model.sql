-- Per-asset autoregression of log daily volume on the previous calendar day.
WITH q AS (
  SELECT DISTINCT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp,
         CAST(source_timestamp AS DATE) AS day
  FROM market_facts
  WHERE coin_id <> '' AND source_timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)),
v AS (
  SELECT coin_id, day, arg_max(vol, source_timestamp) AS volume FROM (
    SELECT coin_id, day, source_timestamp, avg(volume_24h_usd) AS vol FROM q
    WHERE volume_24h_usd > 0 AND NOT isnan(volume_24h_usd) GROUP BY 1, 2, 3) GROUP BY 1, 2),
p AS (
  SELECT coin_id, ln(lag(volume) OVER w) AS x, ln(volume) AS y, day - lag(day) OVER w AS gap
  FROM v WINDOW w AS (PARTITION BY coin_id ORDER BY day)),
f AS (
  SELECT coin_id, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2,
         var_pop(y) AS vy, var_pop(x) AS vx
  FROM p WHERE gap = 1 GROUP BY coin_id HAVING count(*) >= 10),
last AS (SELECT coin_id, arg_max(volume, day) AS lv FROM v GROUP BY coin_id)
SELECT coin_id, CAST(n AS INTEGER) AS n, a, b, CASE WHEN vy > 0 THEN r2 END AS r2, exp(a + b * ln(lv)) AS forecast
FROM f JOIN last USING (coin_id) WHERE vx > 0
