-- Status changes per ticket numbered by time, then event id.
WITH ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits), hist AS (
  SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, event_id, audit_id) AS INTEGER) AS seq,
         audit_id, event_id, changed_at, author_id, from_status, to_status
  FROM (SELECT DISTINCT a.ticket_id, ce.audit_id, ce.event_id, a.created_at AS changed_at, a.author_id,
               ce.previous_value AS from_status, ce.value AS to_status
        FROM ce JOIN a ON ce.audit_id = a.id WHERE ce.field_name = 'status')
)
SELECT * FROM hist
