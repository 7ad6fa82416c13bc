-- Entities whose newest versions are several distinct rows.
SELECT 'tickets' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM tickets)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'ticket_metrics' AS "table", CAST(ticket_id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rk FROM ticket_metrics)
  WHERE rk = 1) GROUP BY ticket_id HAVING count(*) >= 2
UNION ALL
SELECT 'satisfaction_ratings' AS "table", CAST(ticket_id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY _sdc_sequence DESC) AS rk FROM satisfaction_ratings)
  WHERE rk = 1) GROUP BY ticket_id HAVING count(*) >= 2
UNION ALL
SELECT 'users' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM users)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'organizations' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rk FROM organizations)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'crm_accounts' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC) AS rk FROM crm_accounts)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'crm_opportunities' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC) AS rk FROM crm_opportunities)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'crm_users' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC) AS rk FROM crm_users)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'crm_user_roles' AS "table", CAST(id AS VARCHAR) AS entity, count(*) AS versions FROM (
  SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC) AS rk FROM crm_user_roles)
  WHERE rk = 1) GROUP BY id HAVING count(*) >= 2
