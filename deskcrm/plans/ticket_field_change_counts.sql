-- Change events and changed tickets per field and month.
WITH ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits)
SELECT ce.field_name, CAST(date_trunc('month', CAST(a.created_at AS DATE)) AS DATE) AS month,
       count(DISTINCT (ce.audit_id, ce.event_id)) AS changes, count(DISTINCT a.ticket_id) AS tickets
FROM ce JOIN a ON ce.audit_id = a.id WHERE ce.field_name IS NOT NULL GROUP BY ALL
