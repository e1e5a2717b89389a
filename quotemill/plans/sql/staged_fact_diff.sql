-- Keys in both tables with one measure triple each side and different values.
WITH f AS (
  SELECT coin_id, source_timestamp, count(*) AS n, any_value(price_usd) AS p, any_value(market_cap_usd) AS c,
         any_value(volume_24h_usd) AS v
  FROM (SELECT DISTINCT coin_id, source_timestamp, price_usd, market_cap_usd, volume_24h_usd FROM market_facts
        WHERE source_timestamp IS NOT NULL) GROUP BY 1, 2 HAVING count(*) = 1),
s AS (
  SELECT coin_id, source_timestamp, count(*) AS n, any_value(price_usd) AS p, any_value(market_cap_usd) AS c,
         any_value(volume_24h_usd) AS v
  FROM (SELECT DISTINCT coin_id, CAST(timezone('UTC', source_timestamp) AS TIMESTAMP) AS source_timestamp,
               price_usd, market_cap_usd, volume_24h_usd FROM staged_quotes WHERE source_timestamp IS NOT NULL)
  GROUP BY 1, 2 HAVING count(*) = 1),
j AS (
  SELECT f.coin_id, f.source_timestamp, f.p AS fact_price, f.c AS fact_cap, f.v AS fact_volume,
         s.p AS staged_price, s.c AS staged_cap, s.v AS staged_volume,
         list_filter([CASE WHEN f.p IS DISTINCT FROM s.p THEN 'price_usd' END,
                      CASE WHEN f.c IS DISTINCT FROM s.c THEN 'market_cap_usd' END,
                      CASE WHEN f.v IS DISTINCT FROM s.v THEN 'volume_24h_usd' END], lambda x: x IS NOT NULL) AS changed
  FROM f JOIN s ON f.coin_id = s.coin_id AND f.source_timestamp = s.source_timestamp)
SELECT * FROM j WHERE len(changed) > 0
