-- Minutes spent attributed to each organization of a ticket's latest rows.
WITH latest AS (
  SELECT DISTINCT * EXCLUDE (rk)
  FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM tickets) WHERE rk = 1
),
ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id FROM ticket_audits),
ts AS (
  SELECT a.ticket_id, max(CAST(ce.value AS BIGINT)) AS time_spent
  FROM ce JOIN a ON ce.audit_id = a.id WHERE ce.field_name = '34347708' AND ce.value <> ''
  GROUP BY a.ticket_id
), orgs AS (SELECT DISTINCT id AS ticket_id, organization_id FROM latest)
SELECT o.organization_id, count(DISTINCT ts.ticket_id) AS tickets, CAST(sum(ts.time_spent) AS BIGINT) AS minutes,
       sum(ts.time_spent) / 60.0 AS hours
FROM ts JOIN orgs o ON o.ticket_id = ts.ticket_id GROUP BY o.organization_id
