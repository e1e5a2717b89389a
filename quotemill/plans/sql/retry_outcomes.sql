-- Each failed attempt, its retry within 60 seconds in the same lane, and the outcome.
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, collector, lane, poll_ts, http_status FROM poll_log),
f AS (SELECT * FROM p WHERE http_status IS NULL OR http_status <> 200),
c AS (
  SELECT f.poll_id, arg_min(struct_pack(ts := p.poll_ts, id := p.poll_id, st := p.http_status),
                            struct_pack(ts := p.poll_ts, id := p.poll_id)) AS r
  FROM f JOIN p ON p.collector = f.collector AND p.lane = f.lane AND p.poll_ts > f.poll_ts
              AND epoch_us(p.poll_ts) - epoch_us(f.poll_ts) <= 60000000
  GROUP BY f.poll_id)
SELECT f.poll_id, c.r.id AS retry_poll_id, (epoch_us(c.r.ts) - epoch_us(f.poll_ts)) / 1e6 AS delay_seconds,
       CASE WHEN c.r IS NULL THEN 'no_retry' WHEN c.r.st = 200 THEN 'recovered' ELSE 'failed_again' END AS outcome
FROM f LEFT JOIN c USING (poll_id)
