-- Quote-time to quote-time returns per asset.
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
)
SELECT coin_id, source_timestamp, prev_timestamp, price, price / prev_price - 1 AS simple_return,
       ln(price / prev_price) AS log_return
FROM prev WHERE prev_timestamp IS NOT NULL
