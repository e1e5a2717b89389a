-- Ids with several symbols and symbols with several ids (symbols trimmed and lower-cased).
WITH p AS (
  SELECT DISTINCT coin_id, lower(regexp_replace(coin_symbol, '^\s+|\s+$', '', 'g')) AS symbol
  FROM market_facts WHERE coin_id <> '' AND coin_symbol IS NOT NULL),
k AS (SELECT * FROM p WHERE symbol <> '')
SELECT 'id_many_symbols' AS kind, coin_id AS value, list_sort(list(DISTINCT symbol)) AS others
FROM k GROUP BY coin_id HAVING count(DISTINCT symbol) >= 2
UNION ALL
SELECT 'symbol_many_ids', symbol, list_sort(list(DISTINCT coin_id)) FROM k GROUP BY symbol HAVING count(DISTINCT coin_id) >= 2
