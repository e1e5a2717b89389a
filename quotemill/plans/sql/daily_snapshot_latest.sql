-- Each day's latest extractor run per asset, with the stated tie-break.
SELECT coin_id, symbol, price_usd, market_cap_usd, volume_24h_usd, snapshot_date, ingestion_timestamp, source FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, coin_id
           ORDER BY CAST(ingestion_timestamp AS TIMESTAMPTZ) DESC NULLS LAST, price_usd ASC NULLS LAST,
                    market_cap_usd ASC NULLS LAST, volume_24h_usd ASC NULLS LAST, symbol ASC NULLS LAST) AS rn
  FROM daily_snapshots WHERE coin_id IS NOT NULL)
WHERE rn = 1
