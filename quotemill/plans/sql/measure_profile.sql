-- Nulls, NaNs, zeros, negatives and range of each measure.
SELECT 'price_usd' AS column_name, count(*) AS rows, count(*) - count(price_usd) AS nulls,
       count(*) FILTER (WHERE isnan(price_usd)) AS nans, count(*) FILTER (WHERE price_usd = 0) AS zeros,
       count(*) FILTER (WHERE price_usd < 0) AS negatives,
       min(price_usd) FILTER (WHERE NOT isnan(price_usd)) AS min_value,
       max(price_usd) FILTER (WHERE NOT isnan(price_usd)) AS max_value,
       avg(price_usd) FILTER (WHERE NOT isnan(price_usd)) AS mean_value FROM market_facts
UNION ALL
SELECT 'market_cap_usd', count(*), count(*) - count(market_cap_usd), count(*) FILTER (WHERE isnan(market_cap_usd)),
       count(*) FILTER (WHERE market_cap_usd = 0), count(*) FILTER (WHERE market_cap_usd < 0),
       min(market_cap_usd) FILTER (WHERE NOT isnan(market_cap_usd)), max(market_cap_usd) FILTER (WHERE NOT isnan(market_cap_usd)),
       avg(market_cap_usd) FILTER (WHERE NOT isnan(market_cap_usd)) FROM market_facts
UNION ALL
SELECT 'volume_24h_usd', count(*), count(*) - count(volume_24h_usd), count(*) FILTER (WHERE isnan(volume_24h_usd)),
       count(*) FILTER (WHERE volume_24h_usd = 0), count(*) FILTER (WHERE volume_24h_usd < 0),
       min(volume_24h_usd) FILTER (WHERE NOT isnan(volume_24h_usd)), max(volume_24h_usd) FILTER (WHERE NOT isnan(volume_24h_usd)),
       avg(volume_24h_usd) FILTER (WHERE NOT isnan(volume_24h_usd)) FROM market_facts
