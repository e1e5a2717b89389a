-- Non-empty objects with collector and zone.
SELECT key, split_part(key, '/', 1) AS collector,
       CASE WHEN regexp_matches(key, '^[^/]+/(raw/)?market_data_.*\.json$') THEN 'raw'
            WHEN regexp_matches(key, '^[^/]+/processed/') THEN 'processed'
            WHEN regexp_matches(key, '^[^/]+/snapshots/') THEN 'snapshots'
            ELSE 'other' END AS zone,
       size, last_modified
FROM object_listing WHERE size > 0 AND NOT ends_with(key, '/')
