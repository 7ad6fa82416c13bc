-- Orphan references per check.
SELECT 'ticket_audits.ticket_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.ticket_id) AS orphan_values
FROM ticket_audits s WHERE s.ticket_id IS NOT NULL AND s.ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_metrics.ticket_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.ticket_id) AS orphan_values
FROM ticket_metrics s WHERE s.ticket_id IS NOT NULL AND s.ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
UNION ALL
SELECT 'satisfaction_ratings.ticket_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.ticket_id) AS orphan_values
FROM satisfaction_ratings s WHERE s.ticket_id IS NOT NULL AND s.ticket_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets.organization_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.organization_id) AS orphan_values
FROM tickets s WHERE s.organization_id IS NOT NULL AND s.organization_id NOT IN (SELECT id FROM organizations WHERE id IS NOT NULL)
UNION ALL
SELECT 'users.organization_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.organization_id) AS orphan_values
FROM users s WHERE s.organization_id IS NOT NULL AND s.organization_id NOT IN (SELECT id FROM organizations WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets.requester_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.requester_id) AS orphan_values
FROM tickets s WHERE s.requester_id IS NOT NULL AND s.requester_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'tickets.assignee_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.assignee_id) AS orphan_values
FROM tickets s WHERE s.assignee_id IS NOT NULL AND s.assignee_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_audits.author_id' AS "check", count(*) AS orphan_rows, count(DISTINCT s.author_id) AS orphan_values
FROM ticket_audits s WHERE s.author_id IS NOT NULL AND s.author_id <> -1 AND s.author_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
