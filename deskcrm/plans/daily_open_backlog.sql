-- Open tickets at the end of each day by brute force over (day, ticket) pairs.
WITH ce AS (
  SELECT DISTINCT audit_id, e.id AS event_id, e.field_name, e.value, e.previous_value
  FROM (SELECT id AS audit_id, unnest(events) AS e FROM ticket_audits)
), a AS (SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits), hist AS (
  SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, event_id, audit_id) AS INTEGER) AS seq,
         audit_id, event_id, changed_at, author_id, from_status, to_status
  FROM (SELECT DISTINCT a.ticket_id, ce.audit_id, ce.event_id, a.created_at AS changed_at, a.author_id,
               ce.previous_value AS from_status, ce.value AS to_status
        FROM ce JOIN a ON ce.audit_id = a.id WHERE ce.field_name = 'status')
), days AS (
  SELECT CAST(d AS DATE) AS date FROM (
    SELECT generate_series(min(CAST(changed_at AS DATE))::TIMESTAMP, max(CAST(changed_at AS DATE))::TIMESTAMP,
                           INTERVAL 1 DAY) AS s FROM hist), unnest(s) AS g(d)
), last_state AS (
  SELECT days.date, hist.ticket_id, hist.to_status
  FROM days JOIN hist ON CAST(hist.changed_at AS DATE) <= days.date
  QUALIFY row_number() OVER (PARTITION BY days.date, hist.ticket_id ORDER BY hist.seq DESC) = 1
), open_per_day AS (
  SELECT date, count(*) FILTER (WHERE to_status IN ('new', 'open', 'pending', 'hold')) AS open_tickets
  FROM last_state GROUP BY date
)
SELECT days.date, CAST(coalesce(o.open_tickets, 0) AS BIGINT) AS open_tickets,
       CAST((SELECT count(*) FROM hist WHERE seq = 1 AND CAST(changed_at AS DATE) = days.date) AS BIGINT) AS opened,
       CAST((SELECT count(*) FROM hist WHERE CAST(changed_at AS DATE) = days.date) AS BIGINT) AS changes
FROM days LEFT JOIN open_per_day o ON o.date = days.date
