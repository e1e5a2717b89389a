-- Fact rows equal except for load_date, collapsed with first load and copy count.
SELECT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp,
       min(load_date) AS first_load, count(*) AS copies
FROM market_facts GROUP BY ALL
