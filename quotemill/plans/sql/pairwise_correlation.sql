-- Pearson correlation of daily log returns for asset pairs with at least 20 common days.
WITH q AS (
  SELECT DISTINCT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp,
         CAST(source_timestamp AS DATE) AS day
  FROM market_facts
  WHERE coin_id <> '' AND source_timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)
),
pts AS (SELECT coin_id, day, source_timestamp, avg(price_usd) AS price FROM q GROUP BY 1, 2, 3),
closes AS (SELECT coin_id, day, arg_max(price, source_timestamp) AS close FROM pts GROUP BY 1, 2),
r AS (
  SELECT coin_id, day, ln(close / lag(close) OVER (PARTITION BY coin_id ORDER BY day)) AS lr FROM closes
),
rr AS (SELECT * FROM r WHERE lr IS NOT NULL),
p AS (
  SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days, corr(a.lr, b.lr) AS correlation,
         var_pop(a.lr) AS va, var_pop(b.lr) AS vb
  FROM rr a JOIN rr b ON a.day = b.day AND a.coin_id < b.coin_id
  GROUP BY 1, 2)
SELECT coin_a, coin_b, CAST(days AS INTEGER) AS days, correlation FROM p WHERE days >= 20 AND va > 0 AND vb > 0
