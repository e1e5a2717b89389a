-- Processed rows with at least one problem, and the problems in a fixed order.
WITH f AS (
  SELECT *, list_filter([
    CASE WHEN price_usd IS NULL THEN 'price_null' END,
    CASE WHEN isnan(price_usd) THEN 'price_nan' END,
    CASE WHEN NOT isnan(price_usd) AND price_usd <= 0 THEN 'price_nonpositive' END,
    CASE WHEN market_cap_usd IS NULL THEN 'cap_null' END,
    CASE WHEN isnan(market_cap_usd) THEN 'cap_nan' END,
    CASE WHEN market_cap_usd = 0 THEN 'cap_zero' END,
    CASE WHEN NOT isnan(market_cap_usd) AND market_cap_usd < 0 THEN 'cap_negative' END,
    CASE WHEN volume_24h_usd IS NULL THEN 'volume_null' END,
    CASE WHEN isnan(volume_24h_usd) THEN 'volume_nan' END,
    CASE WHEN NOT isnan(volume_24h_usd) AND volume_24h_usd < 0 THEN 'volume_negative' END,
    CASE WHEN coin_symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN coin_symbol <> lower(regexp_replace(coin_symbol, '^\s+|\s+$', '', 'g')) THEN 'symbol_unclean' END,
    CASE WHEN coin_id = '' THEN 'id_empty' END,
    CASE WHEN source_timestamp IS NULL THEN 'ts_null' END], lambda x: x IS NOT NULL) AS flags
  FROM staged_quotes)
SELECT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp, load_date, flags
FROM f WHERE len(flags) > 0
