-- The five fact rows loaded last, with the fixed tie-break.
SELECT * FROM market_facts
ORDER BY load_date DESC NULLS FIRST, source_timestamp DESC NULLS LAST, coin_id ASC NULLS FIRST,
         coin_symbol ASC NULLS FIRST, price_usd ASC NULLS FIRST, market_cap_usd ASC NULLS FIRST,
         volume_24h_usd ASC NULLS FIRST
LIMIT 5
