-- Per load run: rows, assets, source-time range, NULL source times and exact duplicates.
WITH d AS (SELECT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp, load_date,
                  count(*) AS c FROM market_facts GROUP BY ALL)
SELECT load_date, sum(c) AS rows, count(DISTINCT CASE WHEN coin_id <> '' THEN coin_id END) AS assets,
       min(source_timestamp) AS first_source, max(source_timestamp) AS last_source,
       sum(CASE WHEN source_timestamp IS NULL THEN c ELSE 0 END) AS null_source, sum(c) - count(*) AS duplicate_rows
FROM d GROUP BY load_date
