-- Audits below the created_at of some audit that arrived strictly earlier (brute force).
WITH au AS (
  SELECT id, min(ticket_id) AS ticket_id, min(created_at) AS created_at, min(_sdc_batched_at) AS arrival
  FROM ticket_audits GROUP BY id
)
SELECT a.id, a.ticket_id, a.created_at, a.arrival,
       (epoch_us(a.arrival) - epoch_us(a.created_at)) / 3600000000.0 AS lag_hours
FROM au a
WHERE a.created_at < (SELECT max(b.created_at) FROM au b WHERE b.arrival < a.arrival)
