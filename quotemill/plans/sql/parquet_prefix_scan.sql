-- Parquet objects below each collector's processed fact prefix, at any depth.
SELECT key, size FROM object_listing
WHERE starts_with(key, split_part(key, '/', 1) || '/processed/fact_market_data/') AND ends_with(key, '.parquet')
