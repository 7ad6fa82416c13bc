-- Largest integer minutes-spent value per ticket over all audits.
WITH ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id FROM ticket_audits)
SELECT a.ticket_id, max(CAST(ce.value AS BIGINT)) AS time_spent
FROM ce JOIN a ON ce.audit_id = a.id
WHERE ce.field_name = '34347708' AND ce.value <> ''
GROUP BY a.ticket_id
