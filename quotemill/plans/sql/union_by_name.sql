-- Fact table and processed zone in one bag, times as UTC wall time.
SELECT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp, load_date,
       'market_facts' AS origin FROM market_facts
UNION ALL
SELECT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd,
       CAST(timezone('UTC', source_timestamp) AS TIMESTAMP), CAST(timezone('UTC', load_date) AS TIMESTAMP),
       'staged_quotes' FROM staged_quotes
