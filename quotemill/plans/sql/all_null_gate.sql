-- Gate report: per measure, rows, real values and whether it passes.
SELECT column_name, rows, present, rows = 0 OR present > 0 AS passed FROM (
  SELECT 'price_usd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)) AS present FROM staged_quotes
  UNION ALL
  SELECT 'market_cap_usd', count(*), count(*) FILTER (WHERE market_cap_usd IS NOT NULL AND NOT isnan(market_cap_usd)) FROM staged_quotes
  UNION ALL
  SELECT 'volume_24h_usd', count(*), count(*) FILTER (WHERE volume_24h_usd IS NOT NULL AND NOT isnan(volume_24h_usd)) FROM staged_quotes)
