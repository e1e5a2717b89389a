-- Each kept snapshot value against the nearest fact quote within 30 minutes.
WITH s AS (
  SELECT snapshot_date, coin_id, price_usd AS snapshot_price,
         CAST(timezone('UTC', CAST(ingestion_timestamp AS TIMESTAMPTZ)) AS TIMESTAMP) AS at
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, coin_id
           ORDER BY CAST(ingestion_timestamp AS TIMESTAMPTZ) DESC NULLS LAST, price_usd ASC NULLS LAST,
                    market_cap_usd ASC NULLS LAST, volume_24h_usd ASC NULLS LAST, symbol ASC NULLS LAST) AS rn
        FROM daily_snapshots WHERE coin_id IS NOT NULL)
  WHERE rn = 1 AND price_usd > 0 AND NOT isnan(price_usd)),
q AS (
  SELECT DISTINCT coin_id, coin_symbol, price_usd, market_cap_usd, volume_24h_usd, source_timestamp FROM market_facts
  WHERE coin_id <> '' AND source_timestamp IS NOT NULL AND price_usd > 0 AND NOT isnan(price_usd)),
m AS (
  SELECT s.snapshot_date, s.coin_id,
         arg_min(struct_pack(p := q.price_usd, d := (epoch_us(q.source_timestamp) - epoch_us(s.at)) / 1e6),
                 struct_pack(a := abs(epoch_us(q.source_timestamp) - epoch_us(s.at)), t := q.source_timestamp, p := q.price_usd)) AS b
  FROM s JOIN q ON q.coin_id = s.coin_id AND abs(epoch_us(q.source_timestamp) - epoch_us(s.at)) <= 1800000000
  GROUP BY 1, 2)
SELECT s.snapshot_date, s.coin_id, s.snapshot_price, m.b.p AS fact_price, m.b.d AS seconds_apart,
       s.snapshot_price / m.b.p - 1 AS diff_ratio
FROM s LEFT JOIN m USING (snapshot_date, coin_id)
