-- Previous value of each ticket's first priority change, joined back on the event id alone.
WITH ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits),
firsts AS (
  SELECT a.ticket_id, min(ce.event_id) AS event_id
  FROM ce JOIN a ON ce.audit_id = a.id
  WHERE ce.field_name = '33471847' AND ce.previous_value IS NOT NULL AND ce.previous_value <> ''
  GROUP BY a.ticket_id
)
SELECT DISTINCT f.ticket_id, ce.previous_value AS initial_priority
FROM firsts f JOIN ce ON ce.event_id = f.event_id
