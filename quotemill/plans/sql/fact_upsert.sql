-- Fact rows whose (coin_id, source_timestamp) no staged row has, plus every staged row as stored.
WITH s AS (
  SELECT coin_id, coin_symbol,
         CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd,
         CASE WHEN isnan(market_cap_usd) THEN NULL ELSE market_cap_usd END AS market_cap_usd,
         CASE WHEN isnan(volume_24h_usd) THEN NULL ELSE volume_24h_usd END AS volume_24h_usd,
         CAST(timezone('UTC', source_timestamp) AS TIMESTAMP) AS source_timestamp,
         CAST(timezone('UTC', load_date) AS TIMESTAMP) AS load_date
  FROM staged_quotes)
SELECT f.* FROM market_facts f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.coin_id = f.coin_id AND s.source_timestamp = f.source_timestamp)
UNION ALL
SELECT * FROM s
