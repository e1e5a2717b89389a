-- Thirty-day rolling sample standard deviation of daily log returns.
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
lr AS (SELECT coin_id, day, ln(close / prev_close) AS r FROM rets WHERE prev_day IS NOT NULL)
SELECT a.coin_id, a.day, CAST(count(*) AS INTEGER) AS returns_in_window, stddev_samp(b.r) AS volatility,
       stddev_samp(b.r) * sqrt(365) AS annualised
FROM lr a JOIN lr b ON a.coin_id = b.coin_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.coin_id, a.day HAVING count(*) >= 2
