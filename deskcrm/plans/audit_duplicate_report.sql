-- Audit ids with several raw rows: copies, exact copies, arrival span, content differences.
SELECT id, count(*) AS copies,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_audits x WHERE x.id = t.id)) AS exact_copies,
       min(_sdc_batched_at) AS first_batched_at, max(_sdc_batched_at) AS last_batched_at,
       (SELECT count(*) FROM (SELECT DISTINCT id, ticket_id, created_at, author_id, via, events
                               FROM ticket_audits y WHERE y.id = t.id)) > 1 AS differs
FROM ticket_audits t GROUP BY id HAVING count(*) > 1
